-- uses: review_feature_mart
WITH cells AS (
    SELECT feature, x, if(feature = 'days_since_release', 60, 40) AS bins
    FROM (
        UNPIVOT review_feature_mart ON score_100, reviewer_reviews_last_7d, days_since_release
        INTO NAME feature VALUE x
    )
    WHERE feature <> 'days_since_release' OR x BETWEEN -60 AND 180
), spans AS (
    SELECT feature, bins, min(x) AS low, max(x) - min(x) AS span FROM cells GROUP BY ALL
), placed AS (
    SELECT feature, x, if(span = 0, 0, least(floor((x - low) * bins / span), bins - 1)) AS bin_index
    FROM cells JOIN spans USING (feature, bins)
), grid AS (
    SELECT *, unnest(range(bins))::INT AS bin_index FROM spans
)
SELECT feature, grid.bin_index, low + grid.bin_index * span / bins AS lower_edge,
    low + (grid.bin_index + 1) * span / bins AS upper_edge, count(x) AS reviews
FROM grid LEFT JOIN placed USING (feature, bin_index)
GROUP BY ALL
