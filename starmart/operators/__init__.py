"""DataFrame operators: dimensions, facts, rules, views, measures and reports."""
