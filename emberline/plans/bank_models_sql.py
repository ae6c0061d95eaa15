"""DuckDB reference queries for the custom response model scoring jobs."""

SCORE_CUSTOM_MODEL = """
SELECT contact_id, if(z > 0, 'yes', 'no') AS prediction_label,
       if(z > 0, 1 / (1 + exp(-z)), 1 - 1 / (1 + exp(-z))) AS prediction_score
FROM (SELECT contact_id,
             -3.001 + 0.004 * coalesce(duration, 0) + 0.3 * coalesce(previous, 0) + if(poutcome = 'success', 2, 0) AS z
      FROM bank_contacts)
"""

SCORE_CUSTOM_METHODS = """
SELECT contact_id, if(z > 0, 'yes', 'no') AS prediction_label, 1 / (1 + exp(z)) AS prob_no,
       1 / (1 + exp(-z)) AS prob_yes, duration_term, previous_term, poutcome_term
FROM (SELECT contact_id, 0.004 * coalesce(duration, 0)::DOUBLE AS duration_term,
             0.3 * coalesce(previous, 0)::DOUBLE AS previous_term,
             if(poutcome = 'success', 2, 0)::DOUBLE AS poutcome_term,
             -3.001 + duration_term + previous_term + poutcome_term AS z
      FROM bank_contacts)
"""
