WITH
-- include: judged_lines
SELECT batch_no, target_table, verdict, count(*) AS n_lines FROM judged_lines GROUP BY ALL
