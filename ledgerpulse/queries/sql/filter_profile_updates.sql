-- uses: master_changes
SELECT * EXCLUDE (counts) FROM master_changes WHERE counts
