WITH names AS (
  SELECT unnest(['unacceptable_rated_pts', 'very_bad_rated_pts', 'bad_rated_pts', 'good_rated_pts',
    'very_good_rated_pts', 'excellent_rated_pts', 'unacceptable_grade_pts', 'very_bad_grade_pts',
    'bad_grade_pts', 'good_grade_pts', 'very_good_grade_pts']) AS param_name
),
per AS (
  SELECT policy_name,
    count(*) FILTER (WHERE param_name NOT IN (SELECT param_name FROM names)) AS unknown,
    count(DISTINCT param_name) FILTER (WHERE param_name IN (SELECT param_name FROM names)) AS known,
    count(*) FILTER (WHERE param_name IN (SELECT param_name FROM names)) AS known_rows,
    max(param_value) FILTER (WHERE param_name = 'unacceptable_rated_pts') AS l0,
    max(param_value) FILTER (WHERE param_name = 'very_bad_rated_pts') AS l1,
    max(param_value) FILTER (WHERE param_name = 'bad_rated_pts') AS l2,
    max(param_value) FILTER (WHERE param_name = 'good_rated_pts') AS l3,
    max(param_value) FILTER (WHERE param_name = 'very_good_rated_pts') AS l4,
    max(param_value) FILTER (WHERE param_name = 'excellent_rated_pts') AS l5,
    max(param_value) FILTER (WHERE param_name = 'unacceptable_grade_pts') AS c0,
    max(param_value) FILTER (WHERE param_name = 'very_bad_grade_pts') AS c1,
    max(param_value) FILTER (WHERE param_name = 'bad_grade_pts') AS c2,
    max(param_value) FILTER (WHERE param_name = 'good_grade_pts') AS c3,
    max(param_value) FILTER (WHERE param_name = 'very_good_grade_pts') AS c4
  FROM scoring_policies GROUP BY policy_name
),
flags AS (
  SELECT policy_name, (unknown = 0 AND known = 11 AND known_rows = 11) AS complete,
    (l0 <= l1 AND l1 <= l2 AND l2 <= l3 AND l3 <= l4 AND l4 <= l5) AS lv,
    (c0 < c1 AND c1 < c2 AND c2 < c3 AND c3 < c4) AS cv
  FROM per
)
SELECT policy_name, complete, complete AND coalesce(lv, false) AS levels_ordered,
  complete AND coalesce(cv, false) AS cutoffs_ordered,
  complete AND coalesce(lv, false) AND coalesce(cv, false) AS valid
FROM flags
