WITH parts AS (
    SELECT *,
           regexp_extract(
               created_at,
               '^(\d{4}-\d\d-\d\d(?:[T ](?:[01]\d|2[0-3]):\d\d(?::\d\d(?:\.\d+)?)?)?)(Z|([+-])(\d\d):?(\d\d)?)?$',
               ['clock', 'zone', 'sign', 'hh', 'mm']
           ) AS iso
    FROM outlet_orders
), parsed AS (
    SELECT *,
           CASE source_system
               WHEN 'ERP_WEB' THEN try_strptime(created_at, '%d/%m/%Y %H:%M')
               WHEN 'SFA_MOBILE' THEN try_strptime(created_at, '%Y-%m-%d %H:%M:%S')
               ELSE try_cast(iso.clock AS TIMESTAMP)
           END AS created_at_parsed,
           CASE WHEN iso.zone = 'Z' THEN 0
                WHEN iso.zone <> '' THEN 60 * (iso.sign || iso.hh)::INT + coalesce(try_cast(iso.sign || iso.mm AS INT), 0)
                ELSE 330
           END AS minutes_east
    FROM parts
)
SELECT order_id, source_system, order_date, created_at_parsed,
       created_at_parsed + to_minutes(330 - minutes_east) AS created_at_local
FROM parsed
