SELECT * EXCLUDE (updated_block) FROM {{allocation_summaries}}
