WITH usable AS (
    SELECT page_url, body FROM (
        SELECT *, row_number() OVER (PARTITION BY page_url ORDER BY fetched_at, http_status NULLS FIRST, body NULLS FIRST) AS rn FROM loan_page
        WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY'
          AND coalesce(list_bool_and(list_transform(json_extract(body, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true)
          ELSE false END)
    WHERE rn = 1
), elems AS (
    SELECT unnest(json_extract(body, '$[*]')) AS e FROM usable
), loans AS (
    SELECT json_extract_string(e, '$."' || list_filter(json_keys(e), lambda k: lower(k) = 'application_id')[1] || '"') AS application_id,
           json_extract_string(e, '$."' || list_filter(json_keys(e), lambda k: lower(k) = 'gender')[1] || '"') AS gender,
           json_extract_string(e, '$."' || list_filter(json_keys(e), lambda k: lower(k) = 'married')[1] || '"') AS married,
           json_extract_string(e, '$."' || list_filter(json_keys(e), lambda k: lower(k) = 'dependents')[1] || '"') AS dependents,
           json_extract_string(e, '$."' || list_filter(json_keys(e), lambda k: lower(k) = 'education')[1] || '"') AS education,
           json_extract_string(e, '$."' || list_filter(json_keys(e), lambda k: lower(k) = 'self_employed')[1] || '"') AS self_employed,
           TRY_CAST(json_extract_string(e, '$."' || list_filter(json_keys(e), lambda k: lower(k) = 'credit_history')[1] || '"') AS INTEGER) AS credit_history,
           json_extract_string(e, '$."' || list_filter(json_keys(e), lambda k: lower(k) = 'property_area')[1] || '"') AS property_area,
           json_extract_string(e, '$."' || list_filter(json_keys(e), lambda k: lower(k) = 'income')[1] || '"') AS income,
           json_extract_string(e, '$."' || list_filter(json_keys(e), lambda k: lower(k) = 'application_status')[1] || '"') AS application_status
    FROM elems
)
SELECT count(*) FILTER (WHERE application_status = 'Y') AS approved, count(*) FILTER (WHERE application_status = 'N') AS rejected FROM loans
