SELECT terms.*, category AS problem_category FROM terms JOIN term_categories USING (event_type, side, problem)
