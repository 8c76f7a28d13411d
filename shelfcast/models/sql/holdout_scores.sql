-- The scores of the model in use for the holdout year.
-- uses: scores_since_training
SELECT * FROM scores_since_training WHERE model_name = 'current' AND year(day) = 2024
