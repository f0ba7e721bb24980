SELECT user_id, dm_enabled FROM current_settings
