WITH l AS (SELECT *, regexp_replace(line, '\r$', '') AS text FROM landed_lines),
c AS (
  SELECT *, line_no <> 1 AND text <> 'datetime_utc,country,zone_name,zone_id,co2_direct_g_per_kwh,co2_lca_g_per_kwh,carbon_free_pct,renewable_pct,data_source,is_estimated,estimation_method' AS is_data,
    CASE WHEN length(text) = 0 THEN 0
         ELSE length(regexp_replace(regexp_replace(text, '"[^"]*"', '', 'g'), '[^,]', '', 'g')) + 1 END AS nf
  FROM l),
per_line AS (
  SELECT file_path, line_no, bool_or(is_data AND nf = 11) AS wf, bool_or(is_data AND nf <> 11) AS mf, bool_or(suffix(line, chr(13))) AS cr
  FROM c GROUP BY 1, 2),
per_file AS (
  SELECT file_path, count(*)::BIGINT AS lines, (count(*) FILTER (WHERE wf))::BIGINT AS data_lines,
    (count(*) FILTER (WHERE mf))::BIGINT AS malformed_lines, bool_or(cr) AS has_cr
  FROM per_line GROUP BY 1),
landings AS (SELECT file_path, count(DISTINCT landed_at)::BIGINT AS landings, min(landed_at) AS first_landed_at FROM landed_lines GROUP BY 1)
SELECT l.file_path, landings, first_landed_at, lines, data_lines, malformed_lines, has_cr
FROM landings l JOIN per_file p ON l.file_path = p.file_path
ORDER BY 1
