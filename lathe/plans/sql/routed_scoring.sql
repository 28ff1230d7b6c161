WITH contacts AS (
  SELECT DISTINCT ON (contact_id) *, job || '/' || education AS segment FROM prospects
), added AS (
  SELECT p.contact_id, p.segment, c.segment IS NOT NULL AS has_model, c.weight * CASE c.feature
    WHEN '(intercept)' THEN 1.0::DOUBLE
    WHEN 'contact_id' THEN p."contact_id"::DOUBLE
    WHEN 'age' THEN p."age"::DOUBLE
    WHEN 'duration' THEN p."duration"::DOUBLE
    WHEN 'campaign' THEN p."campaign"::DOUBLE
    WHEN 'pdays' THEN p."pdays"::DOUBLE
    WHEN 'previous' THEN p."previous"::DOUBLE
    WHEN 'emp_var_rate' THEN p."emp_var_rate"::DOUBLE
    WHEN 'cons_price_idx' THEN p."cons_price_idx"::DOUBLE
    WHEN 'cons_conf_idx' THEN p."cons_conf_idx"::DOUBLE
    WHEN 'euribor3m' THEN p."euribor3m"::DOUBLE
    WHEN 'nr_employed' THEN p."nr_employed"::DOUBLE
    WHEN 'job' THEN CASE WHEN p."job" = c.level THEN 1.0::DOUBLE END
    WHEN 'marital' THEN CASE WHEN p."marital" = c.level THEN 1.0::DOUBLE END
    WHEN 'education' THEN CASE WHEN p."education" = c.level THEN 1.0::DOUBLE END
    WHEN 'default' THEN CASE WHEN p."default" = c.level THEN 1.0::DOUBLE END
    WHEN 'housing' THEN CASE WHEN p."housing" = c.level THEN 1.0::DOUBLE END
    WHEN 'loan' THEN CASE WHEN p."loan" = c.level THEN 1.0::DOUBLE END
    WHEN 'contact' THEN CASE WHEN p."contact" = c.level THEN 1.0::DOUBLE END
    WHEN 'month' THEN CASE WHEN p."month" = c.level THEN 1.0::DOUBLE END
    WHEN 'day_of_week' THEN CASE WHEN p."day_of_week" = c.level THEN 1.0::DOUBLE END
    WHEN 'poutcome' THEN CASE WHEN p."poutcome" = c.level THEN 1.0::DOUBLE END
    WHEN 'y' THEN CASE WHEN p."y" = c.level THEN 1.0::DOUBLE END
  END AS part
  FROM contacts p LEFT JOIN segment_coefficients c ON p.segment = c.segment
)
SELECT contact_id, segment, CASE WHEN bool_or(has_model) THEN 1 / (1 + exp(-coalesce(sum(part), 0))) END AS score
FROM added GROUP BY contact_id, segment
