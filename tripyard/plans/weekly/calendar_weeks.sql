SELECT (DATE '2023-01-01' + 7 * n::INTEGER)::VARCHAR AS period FROM range(12) weeks(n)
