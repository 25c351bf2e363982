-- The two sides of the split, which share their boundary.
SELECT *
FROM (VALUES
    ('train', TIMESTAMP '0001-01-01', TIMESTAMP '2024-01-01'),
    ('test', TIMESTAMP '2024-01-01', TIMESTAMP '9999-12-31')
) AS periods (split, side_start, side_end)
