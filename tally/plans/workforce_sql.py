"""Reference SQL (DuckDB dialect) stating what the workforce reports return, as of 2025-07-01."""

_WS = r"[\t\n\x0B\f\r\x{85}\p{Z}]"

_DEPARTMENT_KEY = f"lower(regexp_replace(regexp_replace(department, '{_WS}+', ' ', 'g'), '^{_WS}+|{_WS}+$', '', 'g'))"

_TENURE_CTE = """
employee_tenure AS (
  SELECT employee_id, name, department, hire_date, termination_date,
         CAST(date_diff('day', hire_date, coalesce(termination_date, DATE '2025-07-01')) AS DOUBLE) AS tenure_days
  FROM employees
)"""

_LEADERBOARD_CTE = """
sales_leaderboard AS (
  SELECT e.department, s.month, s.employee_id, e.name, s.sales_amount,
         CAST(rank() OVER (PARTITION BY e.department, s.month ORDER BY s.sales_amount DESC) AS INTEGER) AS dept_rank,
         CAST(round(CAST(CAST(
           sum(CAST(CAST(s.sales_amount AS VARCHAR) AS DECIMAL(38, 18))) OVER (PARTITION BY e.department, s.month)
           / count(*) OVER (PARTITION BY e.department, s.month) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)
           AS dept_avg_sales
  FROM employee_sales s JOIN employees e ON e.employee_id = s.employee_id
)"""

EMPLOYEE_TENURE = "WITH" + _TENURE_CTE + "\nSELECT * FROM employee_tenure"

DEPARTMENT_TENURE = "WITH" + _TENURE_CTE + """
SELECT department,
       CAST(round(CAST(CAST(avg(tenure_days) AS VARCHAR) AS DECIMAL(38, 18)), 1) AS DOUBLE) AS avg_tenure_days,
       CAST(count(*) AS BIGINT) AS headcount,
       CAST(count_if(termination_date IS NULL) AS BIGINT) AS active_count
FROM employee_tenure GROUP BY department
"""

LONGEST_TENURED = "WITH" + _TENURE_CTE + """
SELECT CAST(row_number() OVER (ORDER BY tenure_days DESC NULLS LAST, employee_id) AS INTEGER) AS position, *
FROM employee_tenure ORDER BY position LIMIT 10
"""

SALES_LEADERBOARD = "WITH" + _LEADERBOARD_CTE + "\nSELECT * FROM sales_leaderboard"

TOP_PERFORMERS = "WITH" + _LEADERBOARD_CTE + "\nSELECT * FROM sales_leaderboard WHERE dept_rank <= 3"

MONTHLY_SALES_BASELINE = """
SELECT e.employee_id, printf('2024-%02d', m.m) AS month,
       CAST(CASE WHEN e.department = 'Sales' THEN 50000 WHEN e.department = 'Marketing' THEN 30000 ELSE 20000 END
            + abs(e.employee_id * 137 % 7000)
            + CASE WHEN m.m = 11 THEN 8000 WHEN m.m = 12 THEN 12000 ELSE 0 END AS DOUBLE) AS sales_amount
FROM employees e, range(1, 13) m(m)
"""

DEPARTMENT_ATTRITION = f"""
SELECT {_DEPARTMENT_KEY} AS department_key,
       CAST(count(*) AS BIGINT) AS headcount,
       CAST(count_if(termination_date <= DATE '2025-07-01') AS BIGINT) AS leavers,
       count_if(termination_date <= DATE '2025-07-01') / count(*) AS attrition_rate,
       avg(CASE WHEN termination_date <= DATE '2025-07-01'
                THEN CAST(date_diff('day', hire_date, termination_date) AS DOUBLE) END) AS avg_leaver_tenure_days
FROM employees GROUP BY 1
"""

_VALID_MONTH = f"regexp_replace(month, '^{_WS}+|{_WS}+$', '', 'g')"

EMPLOYEE_SALES_MONTHLY = f"""
WITH v AS (
  SELECT employee_id, {_VALID_MONTH} AS month, sales_amount FROM employee_sales
  WHERE regexp_matches({_VALID_MONTH}, '^[0-9]{{4}}-(0[1-9]|1[0-2])$')
),
k AS (SELECT DISTINCT employee_id FROM employees)
SELECT v.employee_id, v.month, sum(v.sales_amount) AS sales_amount, CAST(count(*) AS BIGINT) AS entries,
       bool_or(k.employee_id IS NOT NULL) AS known_employee
FROM v LEFT JOIN k ON k.employee_id = v.employee_id
GROUP BY v.employee_id, v.month
"""

WORKFORCE_DATA_AUDIT = """
SELECT 'employees' AS table_name, 'duplicate_key' AS rule,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS violations
FROM (SELECT count(*) AS n FROM employees GROUP BY employee_id HAVING count(*) > 1)
UNION ALL SELECT 'employees', 'not_null:name', CAST(count_if(name IS NULL) AS BIGINT) FROM employees
UNION ALL SELECT 'employees', 'not_null:department', CAST(count_if(department IS NULL) AS BIGINT) FROM employees
UNION ALL SELECT 'employees', 'not_null:hire_date', CAST(count_if(hire_date IS NULL) AS BIGINT) FROM employees
UNION ALL SELECT 'employee_sales', 'duplicate_key', CAST(coalesce(sum(n), 0) AS BIGINT)
FROM (SELECT count(*) AS n FROM employee_sales GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'employee_sales', 'not_null:employee_id', CAST(count_if(employee_id IS NULL) AS BIGINT) FROM employee_sales
UNION ALL SELECT 'employee_sales', 'not_null:month', CAST(count_if(month IS NULL) AS BIGINT) FROM employee_sales
UNION ALL SELECT 'employee_sales', 'not_null:sales_amount', CAST(count_if(sales_amount IS NULL) AS BIGINT) FROM employee_sales
UNION ALL SELECT 'employee_sales', 'month_format',
  CAST(count_if(NOT regexp_matches(month, '^[0-9]{4}-(0[1-9]|1[0-2])$')) AS BIGINT) FROM employee_sales
UNION ALL SELECT 'employee_sales', 'orphan:employee_id', CAST(count(*) AS BIGINT)
FROM employee_sales s
WHERE employee_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = s.employee_id)
"""

DEPARTMENT_SALES_MONTHLY = f"""
WITH m AS ({EMPLOYEE_SALES_MONTHLY}),
s AS (SELECT employee_id, min({_DEPARTMENT_KEY}) AS department_key FROM employees GROUP BY employee_id)
SELECT s.department_key, m.month, sum(m.sales_amount) AS sales_amount, CAST(count(*) AS BIGINT) AS sellers,
       sum(m.sales_amount) / count(*) AS mean_sales
FROM m LEFT JOIN s ON s.employee_id = m.employee_id
GROUP BY s.department_key, m.month
"""

DEPARTMENT_HEADCOUNT_MONTHLY = f"""
WITH e AS (
  SELECT {_DEPARTMENT_KEY} AS department_key, hire_date, termination_date FROM employees
  WHERE hire_date < DATE '2025-07-01' AND (termination_date IS NULL OR termination_date >= hire_date)
),
k AS (SELECT department_key, date_trunc('month', min(hire_date)) AS first FROM e GROUP BY department_key),
m AS (SELECT department_key, unnest(generate_series(first, TIMESTAMP '2025-06-01', INTERVAL 1 MONTH)) AS m FROM k)
SELECT m.department_key, strftime(m.m, '%Y-%m') AS month,
       CAST(count_if(date_trunc('month', hire_date) = m.m) AS BIGINT) AS hires,
       CAST(count_if(date_trunc('month', termination_date) = m.m) AS BIGINT) AS leavers,
       CAST(count_if(hire_date <= last_day(m.m) AND (termination_date IS NULL OR termination_date > last_day(m.m)))
            AS BIGINT) AS headcount
FROM m JOIN e ON e.department_key IS NOT DISTINCT FROM m.department_key
GROUP BY m.department_key, m.m
"""
