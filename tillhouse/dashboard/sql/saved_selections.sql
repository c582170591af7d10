SELECT * FROM (VALUES
    ('all', DATE '0001-01-01', DATE '9999-12-31', []),
    ('focus', DATE '2023-03-15', DATE '2024-02-29', ['KV', 'TQ', 'LW']),
    ('closed', DATE '2022-10-01', DATE '2022-10-31', [])
) saved(selection, first_date, last_date, states)
