-- The sales of the extract.
SELECT * FROM parsed_lines WHERE origin = 'extract' AND is_sale
