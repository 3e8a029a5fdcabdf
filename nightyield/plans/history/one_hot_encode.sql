-- The indicator that is 1 for each category of each row.
-- uses: history_features, split_train_val_test, indicators
SELECT
    id, year_month, split,
    (SELECT slot FROM indicators WHERE category = 'property_type' AND value = property_type)
        AS property_type_slot,
    (SELECT slot FROM indicators WHERE category = 'room_type' AND value = room_type)
        AS room_type_slot,
    (SELECT slot FROM indicators WHERE category = 'bed_type' AND value = bed_type)
        AS bed_type_slot,
    (SELECT slot FROM indicators WHERE category = 'cancellation_policy' AND value = cancellation_policy)
        AS cancellation_policy_slot,
    (SELECT slot FROM indicators WHERE category = 'neighbourhood' AND value = neighbourhood)
        AS neighbourhood_slot,
    (SELECT count(*) FROM indicators)::int AS width
FROM history_features
JOIN split_train_val_test USING (id, year_month)
