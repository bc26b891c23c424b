-- The labelled sales that do not lie on the default date.
SELECT * FROM labelled_sales WHERE day <> DATE '2000-01-01'
