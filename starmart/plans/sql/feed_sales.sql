-- The sales of the feed, each line once.
SELECT * FROM parsed_lines WHERE origin = 'feed' AND is_sale
