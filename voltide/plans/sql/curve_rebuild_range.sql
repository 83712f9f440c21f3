-- Curve headers over the whole span.
{curve_header}
