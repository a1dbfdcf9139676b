SELECT f.*, (SELECT min(g.batch_no) FROM run_gates g
             WHERE g.batch_no >= f.batch_no AND (g.is_open OR NOT f.passed)) AS moved_by
FROM checked_files f
