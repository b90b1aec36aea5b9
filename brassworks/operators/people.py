"""Employees and customers: lists, role filters, assignment candidates, login matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.joins import small_side
from ..functions.text import js_trim, match_key

EMPLOYEE_COLUMNS = ["employee_id", "first_name", "last_name", "role", "phone_number", "email"]
CUSTOMER_COLUMNS = ["customer_id", "first_name", "last_name", "phone_number", "email", "address"]
ADMIN_NAME = "admin"  # an account whose first and last names are both this is the admin account


def list_employees(employee: DataFrame) -> DataFrame:
    """All employees ordered by id."""
    return employee.select(*EMPLOYEE_COLUMNS).orderBy("employee_id")


LIST_EMPLOYEES_SQL = """
SELECT employee_id, first_name, last_name, role, phone_number, email FROM employee ORDER BY employee_id
"""


def list_customers(shopper: DataFrame) -> DataFrame:
    """All customers ordered by id; e-mails repeated in other case stay separate."""
    return shopper.select(*CUSTOMER_COLUMNS).orderBy("customer_id")


LIST_CUSTOMERS_SQL = """
SELECT customer_id, first_name, last_name, phone_number, email, address FROM shopper ORDER BY customer_id
"""


def role_filter(asked_role: str):
    """Role test used by the shop's assignment forms.

    Sales and Production are matched exactly (case and white space count);
    Purchasing is matched trimmed and lower-cased.
    """
    if asked_role == "Purchasing":
        return F.lower(js_trim("role")) == "purchasing"
    return F.col("role") == asked_role


ASKED_ROLES = ["Sales", "Production", "Purchasing"]


def employees_by_role(employee: DataFrame, roles: list[str] = ASKED_ROLES) -> DataFrame:
    """One row per asked role and matching employee."""
    out = None
    for role in roles:
        part = employee.filter(role_filter(role)).select(F.lit(role).alias("asked_role"), *EMPLOYEE_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


EMPLOYEES_BY_ROLE_SQL = """
SELECT 'Sales' AS asked_role, employee_id, first_name, last_name, role, phone_number, email
FROM employee WHERE role = 'Sales'
UNION ALL
SELECT 'Production', employee_id, first_name, last_name, role, phone_number, email
FROM employee WHERE role = 'Production'
UNION ALL
SELECT 'Purchasing', employee_id, first_name, last_name, role, phone_number, email
FROM employee WHERE lower(regexp_replace(role, '^\\s+|\\s+$', '', 'g')) = 'purchasing'
"""


def first_sales_employee(employee: DataFrame) -> DataFrame:
    """Lowest-numbered sales employee other than employee 1; workload plays no part."""
    return (employee.filter((F.col("employee_id") != 1) & (match_key("role") == "sales"))
                    .orderBy("employee_id").limit(1)
                    .select("employee_id", "first_name", "last_name"))


FIRST_SALES_EMPLOYEE_SQL = """
SELECT employee_id, first_name, last_name FROM employee
WHERE employee_id <> 1 AND lower(rtrim(role)) = 'sales' ORDER BY employee_id LIMIT 1
"""


def assignment_candidates(sales_order: DataFrame, production_order: DataFrame,
                          employee: DataFrame) -> DataFrame:
    """Every sales and production order paired with each employee eligible for it.

    Eligible staff are a role-filtered slice of the employee dimension; its size
    is checked before it is broadcast, and orders are joined to it on the kind
    of assignment, so the large order side is never shuffled.
    """
    staff = (employee.filter(F.col("role").isin("Sales", "Production"))
             .select(F.when(F.col("role") == "Sales", "sales").otherwise("production").alias("kind"),
                     "employee_id",
                     F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("employee_name")))
    orders = (sales_order.select(F.lit("sales").alias("kind"), "order_id",
                                 F.col("sales_employee_id").alias("current"))
              .unionByName(production_order.select(F.lit("production").alias("kind"),
                                                   F.col("production_order_id").alias("order_id"),
                                                   F.col("responsible_employee_id").alias("current"))))
    return (orders.join(small_side(staff), "kind")
            .select("kind", "order_id", "employee_id", "employee_name",
                    F.coalesce(F.col("current") == F.col("employee_id"), F.lit(False)).alias("is_current"),
                    F.col("current").isNull().alias("is_unassigned")))


ASSIGNMENT_CANDIDATES_SQL = """
WITH staff AS (
  SELECT CASE WHEN role = 'Sales' THEN 'sales' ELSE 'production' END AS kind, employee_id,
         first_name || ' ' || last_name AS employee_name
  FROM employee WHERE role IN ('Sales', 'Production')
), orders AS (
  SELECT 'sales' AS kind, order_id, sales_employee_id AS cur FROM sales_order
  UNION ALL
  SELECT 'production', production_order_id, responsible_employee_id FROM production_order
)
SELECT o.kind, o.order_id, s.employee_id, s.employee_name,
       COALESCE(o.cur = s.employee_id, false) AS is_current, o.cur IS NULL AS is_unassigned
FROM orders o JOIN staff s ON s.kind = o.kind
"""


def customer_profiles(shopper: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Full records of the given customers; unknown ids give no row."""
    return (shopper.join(customer_ids.select("customer_id").distinct(), "customer_id", "left_semi")
                   .select(*CUSTOMER_COLUMNS))


def match_customers(shopper: DataFrame, logins: DataFrame) -> DataFrame:
    """Resolve login attempts to customers by first name, last name and e-mail.

    ``logins`` has request_id, first_name, last_name, email as typed. Input is
    trimmed; a customer matches when all three stored fields equal it ignoring
    case and trailing spaces; the lowest matching id wins. ``is_admin`` is 1
    when both stored names are 'admin' in any case.
    """
    keys = ["_k_first", "_k_last", "_k_email"]
    wanted = logins.select("request_id",
                           F.lower(js_trim("first_name")).alias("_k_first"),
                           F.lower(js_trim("last_name")).alias("_k_last"),
                           F.lower(js_trim("email")).alias("_k_email"))
    stored = shopper.select("customer_id", "first_name", "last_name",
                            match_key("first_name").alias("_k_first"),
                            match_key("last_name").alias("_k_last"),
                            match_key("email").alias("_k_email"))
    best = (wanted.join(stored, keys, "left")
            .groupBy("request_id")
            .agg(F.min(F.when(F.col("customer_id").isNotNull(),
                              F.struct("customer_id", "first_name", "last_name"))).alias("m")))
    admin = (match_key("m.first_name") == ADMIN_NAME) & (match_key("m.last_name") == ADMIN_NAME)
    return best.select("request_id", F.col("m.customer_id").alias("customer_id"),
                       F.col("m.first_name").alias("first_name"), F.col("m.last_name").alias("last_name"),
                       F.when(F.col("m").isNotNull(), admin.cast("int")).alias("is_admin"))
