SELECT * EXCLUDE (malformed) FROM {{export_records}} WHERE NOT malformed
