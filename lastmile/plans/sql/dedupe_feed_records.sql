-- Each fed shipment's record from the latest export carrying it.
WITH feed_rows AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feed_row_id) AS rn FROM shipment_feed) WHERE rn = 1
),
objects AS (
    SELECT feed_row_id, export_id, record_no, exported_at,
           CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS is_object,
           CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS obj
    FROM feed_rows
),
cells AS (
    SELECT feed_row_id, export_id, record_no, exported_at, is_object, obj,
           CASE WHEN obj IS NOT NULL THEN json_keys(obj) END AS keys,
           obj->>'$$."Shipment Id"' AS raw_id,
           obj->>'$$."Picked on"' AS "raw Picked on",
           obj->>'$$."First Out-For-Delivery on"' AS "raw First Out-For-Delivery on",
           obj->>'$$."Latest Out-For-Delivery on"' AS "raw Latest Out-For-Delivery on",
           obj->>'$$."Delivered on"' AS "raw Delivered on",
           obj->>'$$."Last Delivery Unable-To"' AS "raw Last Delivery Unable-To",
           obj->>'$$."Returned Datetime on"' AS "raw Returned Datetime on",
           obj->>'$$."Last attempted on"' AS "raw Last attempted on"
    FROM objects
),
decoded AS (
    SELECT feed_row_id, export_id, record_no, exported_at, is_object, keys,
           CASE WHEN regexp_full_match(raw_id, '[0-9]+') THEN TRY_CAST(raw_id AS BIGINT) END AS shipment_id,
           obj->>'$$."AWB No"' AS awb, obj->>'$$."Status"' AS status, obj->>'$$."Delivery Hub"' AS hub, obj->>'$$."Driver Vehicle"' AS driver, obj->>'$$."Vehicle Model"' AS vehicle_model, obj->>'$$."Customer"' AS customer,
           (CASE WHEN regexp_full_match("raw Picked on", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime("raw Picked on", '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match("raw Picked on", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?') THEN try_strptime(substr("raw Picked on", 1, 10) || ' ' || substr("raw Picked on", 12, 8), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(substr(rpad(regexp_extract("raw Picked on", '\.(\d+)', 1), 6, '0'), 1, 6) AS BIGINT)) WHEN regexp_full_match("raw Picked on", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime("raw Picked on", '%d/%m/%Y %H:%M') END) AS picked_at, (CASE WHEN regexp_full_match("raw First Out-For-Delivery on", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime("raw First Out-For-Delivery on", '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match("raw First Out-For-Delivery on", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?') THEN try_strptime(substr("raw First Out-For-Delivery on", 1, 10) || ' ' || substr("raw First Out-For-Delivery on", 12, 8), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(substr(rpad(regexp_extract("raw First Out-For-Delivery on", '\.(\d+)', 1), 6, '0'), 1, 6) AS BIGINT)) WHEN regexp_full_match("raw First Out-For-Delivery on", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime("raw First Out-For-Delivery on", '%d/%m/%Y %H:%M') END) AS first_ofd_at, (CASE WHEN regexp_full_match("raw Latest Out-For-Delivery on", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime("raw Latest Out-For-Delivery on", '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match("raw Latest Out-For-Delivery on", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?') THEN try_strptime(substr("raw Latest Out-For-Delivery on", 1, 10) || ' ' || substr("raw Latest Out-For-Delivery on", 12, 8), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(substr(rpad(regexp_extract("raw Latest Out-For-Delivery on", '\.(\d+)', 1), 6, '0'), 1, 6) AS BIGINT)) WHEN regexp_full_match("raw Latest Out-For-Delivery on", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime("raw Latest Out-For-Delivery on", '%d/%m/%Y %H:%M') END) AS latest_ofd_at, (CASE WHEN regexp_full_match("raw Delivered on", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime("raw Delivered on", '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match("raw Delivered on", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?') THEN try_strptime(substr("raw Delivered on", 1, 10) || ' ' || substr("raw Delivered on", 12, 8), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(substr(rpad(regexp_extract("raw Delivered on", '\.(\d+)', 1), 6, '0'), 1, 6) AS BIGINT)) WHEN regexp_full_match("raw Delivered on", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime("raw Delivered on", '%d/%m/%Y %H:%M') END) AS delivered_at, (CASE WHEN regexp_full_match("raw Last Delivery Unable-To", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime("raw Last Delivery Unable-To", '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match("raw Last Delivery Unable-To", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?') THEN try_strptime(substr("raw Last Delivery Unable-To", 1, 10) || ' ' || substr("raw Last Delivery Unable-To", 12, 8), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(substr(rpad(regexp_extract("raw Last Delivery Unable-To", '\.(\d+)', 1), 6, '0'), 1, 6) AS BIGINT)) WHEN regexp_full_match("raw Last Delivery Unable-To", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime("raw Last Delivery Unable-To", '%d/%m/%Y %H:%M') END) AS unable_at, (CASE WHEN regexp_full_match("raw Returned Datetime on", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime("raw Returned Datetime on", '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match("raw Returned Datetime on", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?') THEN try_strptime(substr("raw Returned Datetime on", 1, 10) || ' ' || substr("raw Returned Datetime on", 12, 8), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(substr(rpad(regexp_extract("raw Returned Datetime on", '\.(\d+)', 1), 6, '0'), 1, 6) AS BIGINT)) WHEN regexp_full_match("raw Returned Datetime on", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime("raw Returned Datetime on", '%d/%m/%Y %H:%M') END) AS returned_at, (CASE WHEN regexp_full_match("raw Last attempted on", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime("raw Last attempted on", '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match("raw Last attempted on", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?') THEN try_strptime(substr("raw Last attempted on", 1, 10) || ' ' || substr("raw Last attempted on", 12, 8), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(substr(rpad(regexp_extract("raw Last attempted on", '\.(\d+)', 1), 6, '0'), 1, 6) AS BIGINT)) WHEN regexp_full_match("raw Last attempted on", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime("raw Last attempted on", '%d/%m/%Y %H:%M') END) AS last_attempted_at,
           CASE WHEN ("raw First Out-For-Delivery on" IS NOT NULL AND "raw First Out-For-Delivery on" <> '' AND (CASE WHEN regexp_full_match("raw First Out-For-Delivery on", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime("raw First Out-For-Delivery on", '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match("raw First Out-For-Delivery on", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?') THEN try_strptime(substr("raw First Out-For-Delivery on", 1, 10) || ' ' || substr("raw First Out-For-Delivery on", 12, 8), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(substr(rpad(regexp_extract("raw First Out-For-Delivery on", '\.(\d+)', 1), 6, '0'), 1, 6) AS BIGINT)) WHEN regexp_full_match("raw First Out-For-Delivery on", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime("raw First Out-For-Delivery on", '%d/%m/%Y %H:%M') END) IS NULL) THEN 'First Out-For-Delivery on' WHEN ("raw Latest Out-For-Delivery on" IS NOT NULL AND "raw Latest Out-For-Delivery on" <> '' AND (CASE WHEN regexp_full_match("raw Latest Out-For-Delivery on", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime("raw Latest Out-For-Delivery on", '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match("raw Latest Out-For-Delivery on", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?') THEN try_strptime(substr("raw Latest Out-For-Delivery on", 1, 10) || ' ' || substr("raw Latest Out-For-Delivery on", 12, 8), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(substr(rpad(regexp_extract("raw Latest Out-For-Delivery on", '\.(\d+)', 1), 6, '0'), 1, 6) AS BIGINT)) WHEN regexp_full_match("raw Latest Out-For-Delivery on", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime("raw Latest Out-For-Delivery on", '%d/%m/%Y %H:%M') END) IS NULL) THEN 'Latest Out-For-Delivery on' WHEN ("raw Delivered on" IS NOT NULL AND "raw Delivered on" <> '' AND (CASE WHEN regexp_full_match("raw Delivered on", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime("raw Delivered on", '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match("raw Delivered on", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?') THEN try_strptime(substr("raw Delivered on", 1, 10) || ' ' || substr("raw Delivered on", 12, 8), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(substr(rpad(regexp_extract("raw Delivered on", '\.(\d+)', 1), 6, '0'), 1, 6) AS BIGINT)) WHEN regexp_full_match("raw Delivered on", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime("raw Delivered on", '%d/%m/%Y %H:%M') END) IS NULL) THEN 'Delivered on' WHEN ("raw Last Delivery Unable-To" IS NOT NULL AND "raw Last Delivery Unable-To" <> '' AND (CASE WHEN regexp_full_match("raw Last Delivery Unable-To", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime("raw Last Delivery Unable-To", '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match("raw Last Delivery Unable-To", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?') THEN try_strptime(substr("raw Last Delivery Unable-To", 1, 10) || ' ' || substr("raw Last Delivery Unable-To", 12, 8), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(substr(rpad(regexp_extract("raw Last Delivery Unable-To", '\.(\d+)', 1), 6, '0'), 1, 6) AS BIGINT)) WHEN regexp_full_match("raw Last Delivery Unable-To", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime("raw Last Delivery Unable-To", '%d/%m/%Y %H:%M') END) IS NULL) THEN 'Last Delivery Unable-To' WHEN ("raw Returned Datetime on" IS NOT NULL AND "raw Returned Datetime on" <> '' AND (CASE WHEN regexp_full_match("raw Returned Datetime on", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime("raw Returned Datetime on", '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match("raw Returned Datetime on", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?') THEN try_strptime(substr("raw Returned Datetime on", 1, 10) || ' ' || substr("raw Returned Datetime on", 12, 8), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(substr(rpad(regexp_extract("raw Returned Datetime on", '\.(\d+)', 1), 6, '0'), 1, 6) AS BIGINT)) WHEN regexp_full_match("raw Returned Datetime on", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime("raw Returned Datetime on", '%d/%m/%Y %H:%M') END) IS NULL) THEN 'Returned Datetime on' END AS bad_key,
           CASE WHEN ("raw First Out-For-Delivery on" IS NOT NULL AND "raw First Out-For-Delivery on" <> '' AND (CASE WHEN regexp_full_match("raw First Out-For-Delivery on", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime("raw First Out-For-Delivery on", '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match("raw First Out-For-Delivery on", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?') THEN try_strptime(substr("raw First Out-For-Delivery on", 1, 10) || ' ' || substr("raw First Out-For-Delivery on", 12, 8), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(substr(rpad(regexp_extract("raw First Out-For-Delivery on", '\.(\d+)', 1), 6, '0'), 1, 6) AS BIGINT)) WHEN regexp_full_match("raw First Out-For-Delivery on", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime("raw First Out-For-Delivery on", '%d/%m/%Y %H:%M') END) IS NULL) THEN "raw First Out-For-Delivery on" WHEN ("raw Latest Out-For-Delivery on" IS NOT NULL AND "raw Latest Out-For-Delivery on" <> '' AND (CASE WHEN regexp_full_match("raw Latest Out-For-Delivery on", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime("raw Latest Out-For-Delivery on", '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match("raw Latest Out-For-Delivery on", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?') THEN try_strptime(substr("raw Latest Out-For-Delivery on", 1, 10) || ' ' || substr("raw Latest Out-For-Delivery on", 12, 8), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(substr(rpad(regexp_extract("raw Latest Out-For-Delivery on", '\.(\d+)', 1), 6, '0'), 1, 6) AS BIGINT)) WHEN regexp_full_match("raw Latest Out-For-Delivery on", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime("raw Latest Out-For-Delivery on", '%d/%m/%Y %H:%M') END) IS NULL) THEN "raw Latest Out-For-Delivery on" WHEN ("raw Delivered on" IS NOT NULL AND "raw Delivered on" <> '' AND (CASE WHEN regexp_full_match("raw Delivered on", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime("raw Delivered on", '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match("raw Delivered on", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?') THEN try_strptime(substr("raw Delivered on", 1, 10) || ' ' || substr("raw Delivered on", 12, 8), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(substr(rpad(regexp_extract("raw Delivered on", '\.(\d+)', 1), 6, '0'), 1, 6) AS BIGINT)) WHEN regexp_full_match("raw Delivered on", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime("raw Delivered on", '%d/%m/%Y %H:%M') END) IS NULL) THEN "raw Delivered on" WHEN ("raw Last Delivery Unable-To" IS NOT NULL AND "raw Last Delivery Unable-To" <> '' AND (CASE WHEN regexp_full_match("raw Last Delivery Unable-To", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime("raw Last Delivery Unable-To", '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match("raw Last Delivery Unable-To", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?') THEN try_strptime(substr("raw Last Delivery Unable-To", 1, 10) || ' ' || substr("raw Last Delivery Unable-To", 12, 8), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(substr(rpad(regexp_extract("raw Last Delivery Unable-To", '\.(\d+)', 1), 6, '0'), 1, 6) AS BIGINT)) WHEN regexp_full_match("raw Last Delivery Unable-To", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime("raw Last Delivery Unable-To", '%d/%m/%Y %H:%M') END) IS NULL) THEN "raw Last Delivery Unable-To" WHEN ("raw Returned Datetime on" IS NOT NULL AND "raw Returned Datetime on" <> '' AND (CASE WHEN regexp_full_match("raw Returned Datetime on", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_strptime("raw Returned Datetime on", '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match("raw Returned Datetime on", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?([+-]\d{2}:\d{2})?') THEN try_strptime(substr("raw Returned Datetime on", 1, 10) || ' ' || substr("raw Returned Datetime on", 12, 8), '%Y-%m-%d %H:%M:%S') + to_microseconds(CAST(substr(rpad(regexp_extract("raw Returned Datetime on", '\.(\d+)', 1), 6, '0'), 1, 6) AS BIGINT)) WHEN regexp_full_match("raw Returned Datetime on", '\d{2}/\d{2}/\d{4} \d{2}:\d{2}') THEN try_strptime("raw Returned Datetime on", '%d/%m/%Y %H:%M') END) IS NULL) THEN "raw Returned Datetime on" END AS raw_value
    FROM cells
),
ok AS (SELECT * FROM decoded WHERE is_object AND bad_key IS NULL AND shipment_id IS NOT NULL)
SELECT feed_row_id, export_id, shipment_id, awb, status, hub, driver, vehicle_model, customer, picked_at, first_ofd_at, latest_ofd_at, delivered_at, unable_at, returned_at, last_attempted_at FROM (
    SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY exported_at DESC, export_id DESC, record_no DESC, feed_row_id DESC) AS rn
    FROM ok
) WHERE rn = 1
