-- uses: log2_ratio, welch_ttest
SELECT study_id, count(*) AS proteins, count(l.log2_ratio) AS valid_ratios,
       min(l.log2_ratio) AS min_ratio, max(l.log2_ratio) AS max_ratio,
       stddev_samp(l.log2_ratio) AS sd_ratio,
       count(*) FILTER (p_value IS NULL OR p_value = 0) AS invalid_p,
       valid_ratios > 10 AS enough_ratios, coalesce(sd_ratio > 0.05, false) AS enough_spread,
       invalid_p = 0 AS p_values_valid, enough_ratios AND enough_spread AND p_values_valid AS passed
FROM log2_ratio l JOIN welch_ttest USING (row_id, study_id)
GROUP BY study_id
