SELECT archive.file_path AS archive_dir, count(*) FILTER (is_fastq) AS n_fastq,
       coalesce(sum(file.size_bytes), 0)::BIGINT AS total_bytes,
       concat_ws(',',
           if(bool_or(ends_with(name, '_R1_001.fastq.gz')), NULL, 'NO_R1'),
           if(bool_or(ends_with(name, '_R2_001.fastq.gz')), NULL, 'NO_R2'),
           if(bool_or(ends_with(name, '_I1_001.fastq.gz'))
              <> bool_or(ends_with(name, '_I2_001.fastq.gz')), 'ONE_INDEX', NULL),
           if(bool_or(name = folder_name || '.md5'), NULL, 'NO_MANIFEST'),
           if(bool_or(NOT is_fastq AND name <> folder_name || '.md5'), NULL, 'NO_SAMPLE_SHEET'),
           if(bool_or(is_fastq AND file.size_bytes = 0), 'EMPTY_FASTQ', NULL),
           if(bool_or(is_fastq AND file.file_mode & 146 <> 0), 'WRITABLE_FASTQ', NULL)) AS problems
FROM store_files AS archive
LEFT JOIN (SELECT * FROM {{_store}} WHERE is_file) AS file ON folder = archive.file_path
WHERE NOT archive.is_file AND regexp_matches(archive.file_path, '_L[0-9]{3}$')
GROUP BY 1
