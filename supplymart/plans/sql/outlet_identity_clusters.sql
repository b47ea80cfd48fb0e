WITH RECURSIVE links AS (
    SELECT a.outlet_id AS here, b.outlet_id AS there FROM outlets a JOIN outlets b USING (gst_number) WHERE gst_number <> ''
    UNION
    SELECT a.outlet_id, b.outlet_id FROM outlets a JOIN outlets b USING (phone) WHERE phone <> ''
), reach(outlet_id, member) AS (
    SELECT outlet_id, outlet_id FROM outlets
    UNION
    SELECT outlet_id, there FROM reach JOIN links ON here = member
)
SELECT r.outlet_id, min(member) AS cluster_id, count(*) AS cluster_size,
       count(*) FILTER (m.outlet_code LIKE 'TST%') > 0 AS has_test_outlet
FROM reach r
JOIN outlets m ON m.outlet_id = r.member
GROUP BY r.outlet_id
