-- The merged header history equals the headers over the whole table.
{curve_header}
