-- Distinct prescriptions with their first delivery.
SELECT empi, medication_date, medication, clinic, inpatient_outpatient, min(delivered_at) AS first_delivered_at
FROM medications
GROUP BY ALL
