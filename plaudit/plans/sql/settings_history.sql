SELECT seq, ts, user_id, action, dm_enabled FROM settings_hist
