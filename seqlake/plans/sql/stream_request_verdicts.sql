SELECT request_id, status, error_code, warnings FROM {{revalidate_requests}}
