-- uses: export_lines
SELECT feed, outcome, count(*) AS lines, min(line_no) AS first_line_no
FROM export_lines
GROUP BY ALL
