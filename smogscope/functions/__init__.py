"""Column functions: indices, categories, calendar fields, scaling, rules, draws."""
