-- Every record of every parseable snapshot body with its position, as text (DuckDB).
WITH parsed AS (
  SELECT snapshot_id, object_key, landed_at, body FROM feed_snapshots
  WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.data') = 'ARRAY'
),
items AS (
  SELECT snapshot_id, landed_at, CAST(json_extract(body, '$.data') AS JSON[]) AS arr FROM parsed
),
numbered AS (
  SELECT snapshot_id, landed_at, unnest(list_transform(range(len(arr)), lambda i: {'i': i, 'r': arr[i + 1]})) AS x
  FROM items
)
SELECT snapshot_id, landed_at, CAST(x.i AS INTEGER) AS item_index,
       x.r ->> 'statnNm' AS station, x.r ->> 'arvlMsg3' AS prev_station, x.r ->> 'subwayId' AS line_id,
       x.r ->> 'updnLine' AS direction, x.r ->> 'barvlDt' AS barvl, x.r ->> 'arvlCd' AS arvl_cd,
       x.r ->> 'btrainNo' AS train_no, x.r ->> 'bstatnNm' AS terminus, x.r ->> 'arvlMsg2' AS message,
       CASE WHEN regexp_full_match(x.r ->> 'recptnDt', '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(x.r ->> 'recptnDt', '%Y-%m-%d %H:%M:%S') END AS record_time
FROM numbered
