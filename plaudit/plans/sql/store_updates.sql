WITH crossed AS (SELECT message_id, list(level) AS sent FROM {{seeded_threshold_crossings}} GROUP BY message_id),
caught_up AS (SELECT user_id, list(level) AS sent FROM {{milestone_catch_up}} GROUP BY user_id),
new_messages AS (
  SELECT c.message_id AS id, c.channel_id, c.user_id, c.reaction_count, c.created_at,
         greatest(COALESCE(s.threshold_1_sent, 0), COALESCE(list_contains(sent, 1), FALSE)::INT) AS threshold_1_sent,
         greatest(COALESCE(s.threshold_5_sent, 0), COALESCE(list_contains(sent, 5), FALSE)::INT) AS threshold_5_sent,
         greatest(COALESCE(s.threshold_10_sent, 0), COALESCE(list_contains(sent, 10), FALSE)::INT) AS threshold_10_sent,
         greatest(COALESCE(s.threshold_20_sent, 0), COALESCE(list_contains(sent, 20), FALSE)::INT) AS threshold_20_sent
  FROM {{seeded_message_counts}} c LEFT JOIN crossed USING (message_id) LEFT JOIN stored_messages s ON s.id = c.message_id),
new_users AS (
  SELECT user_id, COALESCE(a.all_time_count, 0) AS all_time_count, k.current_streak, k.longest_streak, k.last_reaction_date,
         greatest(COALESCE(s.milestone_10_sent, 0), COALESCE(list_contains(sent, 10), FALSE)::INT) AS milestone_10_sent,
         greatest(COALESCE(s.milestone_25_sent, 0), COALESCE(list_contains(sent, 25), FALSE)::INT) AS milestone_25_sent,
         greatest(COALESCE(s.milestone_50_sent, 0), COALESCE(list_contains(sent, 50), FALSE)::INT) AS milestone_50_sent,
         greatest(COALESCE(s.milestone_100_sent, 0), COALESCE(list_contains(sent, 100), FALSE)::INT) AS milestone_100_sent,
         greatest(COALESCE(s.milestone_250_sent, 0), COALESCE(list_contains(sent, 250), FALSE)::INT) AS milestone_250_sent,
         greatest(COALESCE(s.milestone_500_sent, 0), COALESCE(list_contains(sent, 500), FALSE)::INT) AS milestone_500_sent
  FROM {{seeded_streaks}} k LEFT JOIN {{seeded_all_time_counts}} a USING (user_id) LEFT JOIN caught_up USING (user_id)
  LEFT JOIN stored_user_stats s USING (user_id)),
messages AS (SELECT *, FALSE AS fresh FROM stored_messages UNION ALL BY NAME SELECT *, TRUE AS fresh FROM new_messages),
users AS (SELECT *, FALSE AS fresh FROM stored_user_stats UNION ALL BY NAME SELECT *, TRUE AS fresh FROM new_users),
counts AS (
  SELECT 'stored_monthly_stats' AS t, concat_ws('|', user_id, year, month) AS k, 'helpful_count' AS c, helpful_count AS n, FALSE AS fresh FROM stored_monthly_stats
  UNION ALL SELECT 'stored_monthly_stats', concat_ws('|', user_id, year, month), 'helpful_count', helpful_count, TRUE FROM {{seeded_monthly_counts}}
  UNION ALL SELECT 'stored_weekly_stats', concat_ws('|', user_id, week_start::DATE), 'weekly_count', weekly_count, FALSE FROM stored_weekly_stats
  UNION ALL SELECT 'stored_weekly_stats', concat_ws('|', user_id, week_start::DATE), 'weekly_count', weekly_count, TRUE FROM {{seeded_weekly_counts}}
  UNION ALL SELECT 'stored_daily_activity', concat_ws('|', user_id, activity_date::DATE), 'reaction_count', reaction_count, FALSE FROM stored_daily_activity
  UNION ALL SELECT 'stored_daily_activity', concat_ws('|', user_id, activity_date::DATE), 'reaction_count', reaction_count, TRUE FROM {{seeded_daily_counts}}
  UNION ALL SELECT 'stored_user_settings', user_id, 'dm_notifications_enabled', COALESCE(dm_notifications_enabled, 1), FALSE FROM stored_user_settings
  UNION ALL SELECT 'stored_user_settings', user_id, 'dm_notifications_enabled', dm_enabled::INT, TRUE FROM {{seeded_settings}}),
cells AS (
  SELECT t, k, c, COALESCE(n, 0)::BIGINT::VARCHAR AS v, fresh FROM counts
  UNION ALL SELECT 'stored_messages', id, x.c, x.v, fresh FROM (SELECT id, fresh, unnest([
      {c: 'channel_id', v: channel_id}, {c: 'user_id', v: user_id}, {c: 'reaction_count', v: COALESCE(reaction_count, 0)::VARCHAR},
      {c: 'threshold_1_sent', v: COALESCE(threshold_1_sent, 0)::VARCHAR}, {c: 'threshold_5_sent', v: COALESCE(threshold_5_sent, 0)::VARCHAR},
      {c: 'threshold_10_sent', v: COALESCE(threshold_10_sent, 0)::VARCHAR}, {c: 'threshold_20_sent', v: COALESCE(threshold_20_sent, 0)::VARCHAR},
      {c: 'created_at', v: strftime(timezone('UTC', created_at), '%Y-%m-%d %H:%M:%S.%f')}]) AS x FROM messages)
  UNION ALL SELECT 'stored_user_stats', user_id, x.c, x.v, fresh FROM (SELECT user_id, fresh, unnest([
      {c: 'all_time_count', v: COALESCE(all_time_count, 0)::VARCHAR}, {c: 'current_streak', v: COALESCE(current_streak, 0)::VARCHAR},
      {c: 'longest_streak', v: COALESCE(longest_streak, 0)::VARCHAR}, {c: 'last_reaction_date', v: last_reaction_date::DATE::VARCHAR},
      {c: 'milestone_10_sent', v: COALESCE(milestone_10_sent, 0)::VARCHAR}, {c: 'milestone_25_sent', v: COALESCE(milestone_25_sent, 0)::VARCHAR},
      {c: 'milestone_50_sent', v: COALESCE(milestone_50_sent, 0)::VARCHAR}, {c: 'milestone_100_sent', v: COALESCE(milestone_100_sent, 0)::VARCHAR},
      {c: 'milestone_250_sent', v: COALESCE(milestone_250_sent, 0)::VARCHAR}, {c: 'milestone_500_sent', v: COALESCE(milestone_500_sent, 0)::VARCHAR}]) AS x FROM users))
SELECT n.t AS table_name, n.k AS row_key, n.c AS column_name, o.v AS old_value, n.v AS new_value
FROM (SELECT * FROM cells WHERE fresh) n LEFT JOIN (SELECT DISTINCT * FROM cells WHERE NOT fresh) o USING (t, k, c)
WHERE o.t IS NULL OR o.v IS DISTINCT FROM n.v
