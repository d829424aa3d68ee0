-- The well-formed lines of the store's manifests.
WITH bodies AS (SELECT * FROM manifest_files)
SELECT * FROM {{_manifest_lines}} WHERE error_code IS NULL
