WITH counted AS (
    SELECT pct::INT AS threshold_pct,
           (SELECT count(*) FROM matched_sightings WHERE score >= pct / 100) AS matched,
           (SELECT count(*) FROM matched_sightings WHERE score >= pct / 100 AND mrp_mismatch_flag) AS mrp_mismatches
    FROM generate_series(45, 100, 5) thresholds(pct)
)
SELECT *, matched / (SELECT nullif(count(*), 0) FROM competitor_listings) AS match_rate,
       mrp_mismatches / nullif(matched, 0) AS mismatch_rate
FROM counted
