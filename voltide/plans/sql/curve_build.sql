-- Curve headers over every year (each year is built from its own legs only).
{curve_header}
