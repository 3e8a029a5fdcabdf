-- The rows of the feature table fs_review_monthly.
-- uses: panel_features
SELECT
    id, year_month, number_of_reviews, month_since_first_review, month_since_last_review, review_scores_rating,
    review_scores_accuracy, review_scores_cleanliness, review_scores_checkin, review_scores_communication,
    review_scores_location, review_scores_value, reviews_per_month
FROM panel_features
