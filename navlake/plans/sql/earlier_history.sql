-- The history as it stood at the cutoff of the trial runs.
SELECT * FROM nav_history WHERE loaded_at < TIMESTAMP '2019-07-01'
