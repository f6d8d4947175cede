-- Every distinct term and whole item.
SELECT event_type, side, problem FROM terms
UNION SELECT event_type, side, trim(item, ' ') FROM problem_items
