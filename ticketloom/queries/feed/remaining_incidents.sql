-- The current incidents of the users who did not ask for erasure.
-- uses: feed_upsert_latest, erased_users
SELECT * FROM feed_upsert_latest ANTI JOIN erased_users USING (user_id)
