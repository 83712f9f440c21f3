"""Named reports and jobs over a folder of landed tables, each a function of (spark, root)."""
