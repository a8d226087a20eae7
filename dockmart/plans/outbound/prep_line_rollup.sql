WITH lines AS (
    SELECT l.*, category,
           [lpad(part::VARCHAR, 2, '0') FOR part IN [wave_cc, wave_yy, wave_mm, wave_dd]] AS d,
           lpad(coalesce(wave_hms, 0)::VARCHAR, 6, '0') AS t
    FROM ${main_site:prep_lines} l JOIN item_master USING (activity, sku)
), labelled AS (
    SELECT *, owner || quality AS grade,
           d[1] || d[2] || '-' || d[3] || '-' || d[4] || ' ' || t[1:2] || ':' || t[3:4] || ' ' || wave_code AS label
    FROM lines
)
SELECT prep_year, prep_no, max(grade)[1:3] AS owner, max(grade)[4:6] AS quality,
       sum(ordered_qty)::BIGINT AS ordered_qty, max(category) AS category,
       min(label) FILTER (wave_dd > 0) AS wave, wave[18:20] AS wave_code,
       bool_or(starts_with(sku, '7'))::INTEGER AS packaging_flag, max(change_ts) AS last_change
FROM labelled
GROUP BY prep_year, prep_no
