SELECT * EXCLUDE (health_professional) FROM event_register ANTI JOIN latest_changes USING (event_key)
UNION ALL BY NAME SELECT * EXCLUDE (change_id) FROM latest_changes
