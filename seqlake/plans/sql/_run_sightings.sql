-- The run that each FASTQ file of the store bears witness to.
SELECT if(in_archive, left(folder_name, -5), located.run_name) AS run_name, in_archive, folder
FROM {{_store}} JOIN {{locate_runs}} AS located USING (file_path)
