objects AS (
    SELECT line_id, collection, CASE WHEN json_valid(body) THEN body::JSON END AS doc
    FROM json_export
),
latest AS (
    SELECT *, doc->>'_id' AS id FROM objects
    WHERE json_type(doc) = 'OBJECT'
      AND CASE WHEN collection = 'creators' THEN json_type(doc->'_id') = 'VARCHAR'
               ELSE json_type(doc->'_id') LIKE '%INT'
                    AND try_cast(doc->>'_id' AS BIGINT) IS NOT NULL END
    QUALIFY row_number() OVER (PARTITION BY collection, id ORDER BY line_id DESC) = 1
),
-- Each document's values by path, such as $.DC.count, in one map per kind.
documents AS (
    SELECT collection, line_id, l.id,
           map_from_entries(list((fullkey, try_cast(value AS BIGINT)))
                            FILTER (type LIKE '%INT')) AS integers,
           map_from_entries(list((fullkey, try_cast(value AS DOUBLE)))
                            FILTER (type LIKE '%INT' OR type = 'DOUBLE')) AS numbers,
           map_from_entries(list((fullkey, value->>'$')) FILTER (type = 'VARCHAR')) AS texts,
           map_from_entries(list((fullkey, [fullkey || '[' || i || ']'
                                            FOR i IN range(json_array_length(value)::BIGINT)]))
                            FILTER (type = 'ARRAY')) AS elements
    FROM latest l, json_tree(l.doc) GROUP BY collection, line_id, l.id
)
