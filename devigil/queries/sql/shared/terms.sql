-- The items, split at commas and trimmed.
SELECT event_type, side, event_key, trim(unnest(string_split(item, ',')), ' ') AS problem FROM problem_items
