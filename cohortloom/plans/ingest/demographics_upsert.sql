-- Each subject's last delivered demographics row.
SELECT * FROM demographics
QUALIFY row_number() OVER (
    PARTITION BY empi
    ORDER BY delivered_at DESC, gender DESC, date_of_birth DESC, age DESC, spoken_language DESC, race DESC,
        marital_status DESC, religion DESC, is_a_veteran DESC, vital_status DESC, date_of_death DESC
) = 1
