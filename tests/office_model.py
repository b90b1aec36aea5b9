"""The back office's commands applied one at a time in plain Python, to compare the jobs with."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

CENT = Decimal("0.01")


def key(text):
    return text.rstrip(" ").lower()


def number(value):
    if value is None or isinstance(value, bool):
        return None
    try:
        return Decimal(str(value).strip())
    except InvalidOperation:
        return None


def whole(value):
    n = number(value)
    return int(n) if n is not None and n == n.to_integral_value() else None


class Office:
    """State of the tables; ``apply`` decides one command and returns (reason, values)."""

    def __init__(self, tables):
        rows = {name: table.collect() for name, table in tables.items()}
        self.orders = {r.order_id: r.total_amount for r in rows["sales_order"]}
        self.status = {r.order_id: r.order_status for r in rows["sales_order"]}
        self.lines = {(r.order_id, key(r.product_code)) for r in rows["order_detail"]}
        self.codes = defaultdict(list)
        for r in rows["product"]:
            self.codes[key(r.product_code)].append(r.product_code)
        self.stock = {r.product_code: r.stock_quantity for r in rows["product"]}
        self.paid = Counter()
        for r in rows["payment"]:
            if r.payment_status == "Completed":
                self.paid[r.order_id] += r.amount
        self.customers = {r.customer_id for r in rows["shopper"]}
        self.roles = {r.employee_id: r.role for r in rows["employee"]}
        self.emails = {key(r.email) for r in rows["employee"]}
        self.links = {}
        self.materials = {r.material_id for r in rows["raw_material"]}
        self.purchases = {r.purchase_order_id: r.order_status for r in rows["purchase_order"]}
        self.buyers = {r.purchase_order_id: r.responsible_employee_id for r in rows["purchase_order"]}
        self.purchase_lines = {(r.purchase_order_id, r.material_id) for r in rows["purchase_order_detail"]}

    def run(self, requests, *commands):
        """request_id -> (command, reason, values) for every distinct request, in order."""
        unique = {r.request_id: r for r in requests if not commands or r.command in commands}
        return {i: (unique[i].command, *self.apply(unique[i].command, unique[i].body)) for i in sorted(unique)}

    def apply(self, command, body):
        step = getattr(self, command, None)
        if step is None:
            return "unknown_command", None
        try:
            fields = json.loads(body)
        except ValueError:
            fields = None
        if not isinstance(fields, dict):
            return "bad_json", None
        return step(fields)

    def create_sales_order(self, f):
        customer, country, currency, staff = number(f.get("customerId")), number(f.get("countryId")), f.get("usedCurrency"), number(f.get("salesEmployeeId"))
        if customer is None or country is None or not currency:
            return "missing_fields", None
        if staff is not None and staff not in self.roles:
            return "unknown_employee", None
        if customer not in self.customers:
            return "unknown_customer", None
        if country not in range(1, 31):
            return "unknown_country", None
        new = max(self.orders, default=0) + 1
        self.orders[new], self.status[new] = Decimal(0), "New"
        return None, (new,)

    def _item(self, f, order, *more):
        quantity, price = number(f.get("quantity")), number(f.get("unitPrice"))
        if None in (order, quantity, price, *more):
            return "missing_fields"
        if quantity < 1 or quantity != int(quantity) or not 0 <= price <= Decimal("99999999.99"):
            return "bad_item"
        return None

    def add_order_line(self, f):
        order, code = number(f.get("orderId")), f.get("productCode")
        reason = self._item(f, order, code)
        if reason:
            return reason, None
        if order not in self.orders:
            return "unknown_order", None
        if len(self.codes.get(key(code), [])) != 1:
            return "unknown_product", None
        if (order, key(code)) in self.lines:
            return "repeated_product", None
        stored, quantity = self.codes[key(code)][0], int(number(f["quantity"]))
        if quantity > self.stock[stored]:
            return "short_stock", None
        self.stock[stored] -= quantity
        self.lines.add((order, key(code)))
        return None, (stored, self.stock[stored])

    def add_payment(self, f):
        order, amount = number(f.get("orderId")), number(f.get("amount"))
        if order is None or amount is None or not f.get("paymentMethod"):
            return "missing_fields", None
        amount = amount.quantize(CENT, ROUND_HALF_UP)
        if not 0 < amount <= Decimal("9999999999.99"):
            return "bad_amount", None
        if order not in self.orders:
            return "unknown_order", None
        self.paid[order] += amount
        settled = self.paid[order] >= self.orders[order]
        if settled:
            self.status[order] = "New"
        return None, (self.paid[order], settled)

    def _link(self, kind, customer, place, last, reason):
        if customer is None or place is None:
            return "missing_fields", None
        if customer not in self.customers:
            return "unknown_customer", None
        if place not in range(1, last + 1):
            return reason, None
        if (customer, kind) in self.links:
            return "already_linked", None
        self.links[customer, kind] = int(place)
        return None, (kind, int(place))

    def add_domestic_customer(self, f):
        return self._link("domestic", number(f.get("customerId")), number(f.get("regionId")), 7, "unknown_region")

    def add_international_customer(self, f):
        return self._link("international", number(f.get("customerId")), number(f.get("countryId")), 30, "unknown_country")

    def add_purchase_line(self, f):
        order, material = number(f.get("purchaseOrderId")), number(f.get("materialId"))
        reason = self._item(f, order, material)
        if reason:
            return reason, None
        if number(f["quantity"]) > 2**31 - 1:
            return "bad_item", None
        if order not in self.purchases:
            return "unknown_order", None
        if material not in self.materials:
            return "unknown_material", None
        if (order, material) in self.purchase_lines:
            return "repeated_material", None
        self.purchase_lines.add((order, material))
        return None, None

    def update_purchase_status(self, f):
        order, status = number(f.get("purchaseOrderId")), f.get("newStatus")
        if order is None or not status:
            return "missing_fields", None
        if order not in self.purchases:
            return "unknown_order", None
        if status not in ("New", "Ordered", "Received", "Cancelled"):
            return "invalid_status", None
        self.purchases[order] = status
        return None, None

    def assign_purchase_employee(self, f):
        order, staff = number(f.get("purchaseOrderId")), number(f.get("employeeId"))
        if order is None or staff is None:
            return "missing_fields", None
        if order not in self.purchases:
            return "unknown_order", None
        if key(self.roles.get(staff, "")) != "purchasing":
            return "not_purchasing_employee", None
        self.buyers[order] = int(staff)
        return None, None

    def add_employee(self, f):
        if not all(f.get(c) for c in ("firstName", "lastName", "role", "phoneNumber", "email")):
            return "missing_fields", None
        if key(f["email"]) in self.emails:
            return "email_exists", None
        new = max(self.roles, default=0) + 1
        self.roles[new] = f["role"]
        self.emails.add(key(f["email"]))
        return None, (new,)

    def update_employee_role(self, f):
        staff = number(f.get("employeeId"))
        if staff is None or not f.get("newRole"):
            return "missing_fields", None
        if staff not in self.roles:
            return "unknown_employee", None
        self.roles[staff] = f["newRole"]
        return None, None
