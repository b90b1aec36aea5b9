"""Request-at-a-time models of the bulk jobs, written plainly in Python.

They read the same Parquet tables, take the requests one by one in
request_id order and keep state in dictionaries. The Spark jobs must give the
same outcome for every request.
"""

from __future__ import annotations

import json
import math
import os
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import duckdb


def table(folder: str, name: str) -> list[dict]:
    rel = duckdb.sql(f"SELECT * FROM read_parquet('{os.path.join(folder, name + '.parquet')}')")
    cols = rel.columns
    return [dict(zip(cols, r)) for r in rel.fetchall()]


def requests(folder: str, route: str) -> list[tuple[int, object, dict | None]]:
    """(request_id, received_at, parsed body or None) once per request_id, in order."""
    seen = {}
    for r in table(folder, "api_request"):
        if r["route"] == route and r["request_id"] not in seen:
            try:
                body = json.loads(r["body"])
            except ValueError:
                body = None
            seen[r["request_id"]] = (r["received_at"], body if isinstance(body, dict) else None)
    return [(rid, *seen[rid]) for rid in sorted(seen)]


def num(v) -> Decimal | None:
    if v is None or isinstance(v, bool) or isinstance(v, (dict, list)):
        return None
    try:
        return Decimal(str(v).strip())
    except InvalidOperation:
        return None


def whole(v) -> int | None:
    n = num(v)
    if n is None or not n.is_finite() or n != n.to_integral_value():
        return None
    return int(n)


def money(v) -> Decimal | None:
    n = num(v)
    if n is None or not n.is_finite():
        return None
    q = n.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal("1e8") else None


def text(v) -> str | None:
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v) if isinstance(v, (dict, list)) else str(v)


def key(v) -> str | None:
    t = text(v)
    return None if t is None else t.rstrip(" ").lower()


WS = " \t\n\r\x0b\x0c\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200b)) + \
     "\u2028\u2029\u202f\u205f\u3000\ufeff"


def js_trim(v) -> str | None:
    t = text(v)
    return None if t is None else t.strip(WS)


def blank(v) -> bool:
    t = js_trim(v)
    return t is None or t == ""


def product_index(folder: str) -> dict[str, list[dict]]:
    idx: dict[str, list[dict]] = {}
    for p in table(folder, "product"):
        idx.setdefault(key(p["product_code"]), []).append(p)
    return idx


def checkout(folder: str) -> dict[int, tuple]:
    """request_id -> (status, reason, total)."""
    idx = product_index(folder)
    stock = {k: v[0]["stock_quantity"] for k, v in idx.items() if len(v) == 1}
    shoppers = {s["customer_id"] for s in table(folder, "shopper")}
    out = {}
    for rid, _, j in requests(folder, "/api/orders/checkout-pay"):
        reason, total = None, None
        if j is None:
            reason = "bad_json"
        else:
            cust, country = whole(j.get("customerId")), whole(j.get("countryId"))
            cur, meth = text(j.get("usedCurrency")), text(j.get("paymentMethod"))
            items = j.get("items")
            if not cust or not country or not cur or not meth:
                reason = "missing_fields"
            elif not isinstance(items, list) or not items:
                reason = "empty_cart"
            elif cust not in shoppers:
                reason = "unknown_customer"
            else:
                keys = [key(i.get("productCode")) for i in items]
                if any(k is None or len(idx.get(k, [])) != 1 for k in keys):
                    reason = "unknown_product"
                elif len(set(keys)) < len(keys):
                    reason = "repeated_product"
                else:
                    qs = [whole(i.get("quantity")) for i in items]
                    ps = [money(i.get("unitPrice")) for i in items]
                    if any(q is None or q <= 0 for q in qs) or any(p is None or p < 0 for p in ps):
                        reason = "bad_item"
                    elif any(q > stock[k] for q, k in zip(qs, keys)):
                        reason = "short_stock"
                    else:
                        total = sum(q * p for q, p in zip(qs, ps))
                        if total <= 0:
                            reason, total = "zero_total", None
                        else:
                            for q, k in zip(qs, keys):
                                stock[k] -= q
        out[rid] = ("accepted" if reason is None else "rejected", reason, total)
    return out


def production(folder: str) -> tuple[dict[int, tuple], dict[int, int]]:
    """(request_id -> (status, reason), material stock after)."""
    idx = product_index(folder)
    mats = {m["material_id"]: m["stock_quantity"] for m in table(folder, "raw_material")}
    bom: dict[str, list] = {}
    for b in table(folder, "bill_of_materials"):
        if b["material_id"] in mats:
            bom.setdefault(b["product_code"], []).append((b["material_id"], b["required_quantity"]))
    staff = {e["employee_id"] for e in table(folder, "employee")}
    out = {}
    for rid, _, j in requests(folder, "/api/admin/production/produce"):
        reason = None
        if j is None:
            reason = "bad_json"
        else:
            code, q = j.get("productCode"), whole(j.get("quantity"))
            matches = idx.get(key(code), [])
            if code is None or q is None or q < 1:
                reason = "bad_quantity"
            elif j.get("employeeId") is not None and whole(j.get("employeeId")) not in staff:
                reason = "unknown_employee"
            elif len(matches) != 1:
                reason = "unknown_product"
            else:
                needs = [(m, math.ceil(rq * q)) for m, rq in bom.get(matches[0]["product_code"], [])]
                needs = [(m, n) for m, n in needs if n > 0]
                if any(n > mats[m] for m, n in needs):
                    reason = "short_material"
                else:
                    for m, n in needs:
                        mats[m] -= n
        out[rid] = ("accepted" if reason is None else "rejected", reason)
    return out, mats


def carts(folder: str) -> set[tuple]:
    """(cart_id, product_code, quantity, unit_price) left at the end of every cart."""
    products = {p["product_code"]: p for p in table(folder, "product")}
    events: dict[int, dict[int, dict]] = {}
    for e in table(folder, "cart_event"):
        events.setdefault(e["cart_id"], {}).setdefault(e["seq"], e)
    result = set()
    for cart_id, by_seq in events.items():
        lines: dict[str, int] = {}
        for seq in sorted(by_seq):
            e = by_seq[seq]
            action = js_trim(e["action"]).lower()
            code = e["product_code"]
            if action == "add":
                q = 1 if e["quantity"] is None else e["quantity"]
                if code in products and q > 0:
                    new = lines.get(code, 0) + q
                    if new <= products[code]["stock_quantity"]:
                        lines[code] = new
            elif action == "remove":
                lines.pop(code, None)
            elif action == "clear":
                lines.clear()
        for code, q in lines.items():
            vat = products[code]["sales_price"] * Decimal("1.20")
            result.add((cart_id, code, q, (vat if vat != 0 else Decimal(0)).quantize(Decimal("0.0001"))))
    return result


def register(folder: str) -> dict[int, tuple]:
    """request_id -> (status, reason, link)."""
    emails = {js_trim(s["email"]).lower() for s in table(folder, "shopper")}
    out = {}
    for rid, _, j in requests(folder, "/api/auth/register"):
        reason, link = None, None
        if j is None:
            reason = "bad_json"
        elif any(blank(j.get(f)) for f in ("firstName", "lastName", "phoneNumber", "email", "address",
                                           "customerType")):
            reason = "missing_fields"
        else:
            t = text(j.get("customerType"))
            if (t == "domestic" and not whole(j.get("regionId"))) or \
               (t == "international" and not whole(j.get("countryId"))):
                reason = "missing_region_or_country"
            elif js_trim(j.get("email")).lower() in emails:
                reason = "email_exists"
            else:
                emails.add(js_trim(j.get("email")).lower())
                link = t if t in ("domestic", "international") else None
        out[rid] = ("accepted" if reason is None else "rejected", reason, link)
    return out


def add_products(folder: str) -> dict[int, tuple]:
    codes = {key(p["product_code"]) for p in table(folder, "product")}
    classes = {c["class_id"] for c in table(folder, "product_class")}
    out = {}
    for rid, _, j in requests(folder, "/api/admin/products/add"):
        reason = None
        if j is None:
            reason = "bad_json"
        elif any(text(j.get(f)) in (None, "") for f in ("productCode", "productName", "color")) \
                or money(j.get("salesPrice")) is None or whole(j.get("stockQuantity")) is None:
            reason = "missing_fields"
        elif num(j.get("salesPrice")) < 0:
            reason = "negative_price"
        elif whole(j.get("stockQuantity")) < 0:
            reason = "negative_stock"
        elif j.get("classId") is not None and whole(j.get("classId")) not in classes:
            reason = "unknown_class"
        elif key(j.get("productCode")) in codes:
            reason = "code_exists"
        else:
            codes.add(key(j.get("productCode")))
        out[rid] = ("accepted" if reason is None else "rejected", reason)
    return out


def delete_products(folder: str) -> dict[int, tuple]:
    remaining = {key(p["product_code"]) for p in table(folder, "product")}
    new_orders = {o["order_id"] for o in table(folder, "sales_order") if o["order_status"] == "New"}
    on_new = {key(d["product_code"]) for d in table(folder, "order_detail") if d["order_id"] in new_orders}
    out = {}
    for rid, _, j in requests(folder, "/api/admin/products/delete"):
        reason = None
        if j is None or j.get("productCode") is None:
            reason = "bad_request"
        elif key(j.get("productCode")) not in remaining:
            reason = "product_not_found"
        elif key(j.get("productCode")) in on_new:
            reason = "on_new_order"
        else:
            remaining.discard(key(j.get("productCode")))
        out[rid] = ("accepted" if reason is None else "rejected", reason)
    return out


def delete_customers(folder: str) -> dict[int, tuple]:
    remaining = {s["customer_id"] for s in table(folder, "shopper")}
    orders = table(folder, "sales_order")
    active = {o["customer_id"] for o in orders if o["order_status"] in ("New", "Shipped")}
    counts: dict[int, int] = {}
    for o in orders:
        counts[o["customer_id"]] = counts.get(o["customer_id"], 0) + 1
    out = {}
    for rid, _, j in requests(folder, "/api/admin/customers/delete"):
        reason, removed = None, None
        cid = None if j is None else whole(j.get("customerId"))
        if cid is None:
            reason = "bad_request"
        elif cid not in remaining:
            reason = "customer_not_found"
        elif cid in active:
            reason = "active_orders"
        else:
            remaining.discard(cid)
            removed = counts.get(cid, 0)
        out[rid] = ("accepted" if reason is None else "rejected", reason, removed)
    return out


def update_order_statuses(folder: str) -> dict[int, tuple]:
    known = {o["order_id"] for o in table(folder, "sales_order")}
    out = {}
    for rid, _, j in requests(folder, "/api/admin/orders/update-status"):
        reason = None
        if j is None:
            reason = "bad_json"
        else:
            oid, st = whole(j.get("orderId")), text(j.get("newStatus"))
            if not oid or not st:
                reason = "missing_fields"
            elif st not in ("New", "Paid", "Shipped", "Cancelled"):
                reason = "invalid_status"
            elif oid not in known:
                reason = "order_not_found"
        out[rid] = ("accepted" if reason is None else "rejected", reason)
    return out


def purchases(folder: str) -> dict[int, tuple]:
    """One-line purchases: request_id -> (status, reason, total)."""
    prices = {m["material_id"]: m["unit_price"] for m in table(folder, "raw_material")}
    staff = {e["employee_id"] for e in table(folder, "employee")}
    out = {}
    for rid, _, j in requests(folder, "/api/admin/purchase"):
        reason, total = None, None
        if j is None:
            reason = "bad_json"
        else:
            q = whole(j.get("quantity"))
            if whole(j.get("supplierId")) is None or whole(j.get("materialId")) is None or q is None or q <= 0 \
                    or j.get("expectedDate") is None:
                reason = "missing_fields"
            elif j.get("employeeId") is not None and whole(j.get("employeeId")) not in staff:
                reason = "unknown_employee"
            elif whole(j.get("materialId")) not in prices:
                reason = "unknown_material"
            else:
                total = q * prices[whole(j.get("materialId"))]
        out[rid] = ("accepted" if reason is None else "rejected", reason, total)
    return out


def purchase_orders(folder: str) -> dict[int, tuple]:
    """Many-line purchases: request_id -> (status, reason, total)."""
    mats = {m["material_id"] for m in table(folder, "raw_material")}
    staff = {e["employee_id"] for e in table(folder, "employee")}
    out = {}
    for rid, _, j in requests(folder, "/api/admin/purchase-orders/create"):
        reason, total = None, None
        if j is None:
            reason = "bad_json"
        else:
            items = j.get("items")
            if not whole(j.get("supplierId")) or not whole(j.get("employeeId")) or not isinstance(items, list) \
                    or not items:
                reason = "missing_fields"
            else:
                ms = [whole(i.get("materialId")) for i in items]
                qs = [whole(i.get("quantity")) for i in items]
                ps = [money(i.get("unitPrice")) for i in items]
                if any(m is None for m in ms) or any(q is None or q <= 0 for q in qs) \
                        or any(p is None or p < 0 for p in ps):
                    reason = "bad_item"
                elif whole(j.get("employeeId")) not in staff:
                    reason = "unknown_employee"
                elif any(m not in mats for m in ms):
                    reason = "unknown_material"
                elif len(set(ms)) < len(ms):
                    reason = "repeated_material"
                else:
                    total = sum(q * p for q, p in zip(qs, ps))
        out[rid] = ("accepted" if reason is None else "rejected", reason, total)
    return out


def ingest(folder: str) -> set[tuple]:
    """(request_id, route, item_pos, customer_id, product_code, quantity, unit_price, material_id,
    employee_id, order_id, new_status, email) for every readable request."""
    seen = {}
    for r in table(folder, "api_request"):
        seen.setdefault(r["request_id"], r)
    out = set()
    for rid, r in seen.items():
        try:
            j = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(j, dict):
            continue
        items = j.get("items")
        rows = [(i, it) for i, it in enumerate(items)] if isinstance(items, list) and items else [(None, None)]
        for pos, it in rows:
            def pick(f):
                if it is not None and isinstance(it, dict) and it.get(f) is not None:
                    return it.get(f)
                return j.get(f)
            qty = whole(pick("quantity"))
            out.add((rid, r["route"], pos, whole(pick("customerId")), text(pick("productCode")),
                     qty if qty is not None and abs(qty) < 2 ** 31 else None, money(pick("unitPrice")),
                     whole(pick("materialId")), whole(pick("employeeId")), whole(pick("orderId")),
                     text(pick("newStatus")), text(pick("email"))))
    return out


def match_customers(folder: str) -> dict[int, tuple]:
    shoppers = sorted(table(folder, "shopper"), key=lambda s: s["customer_id"])
    out = {}
    for rid, _, j in requests(folder, "/api/auth/login"):
        if j is None:
            continue
        want = tuple(None if js_trim(j.get(f)) is None else js_trim(j.get(f)).lower()
                     for f in ("firstName", "lastName", "email"))
        hit = next((s for s in shoppers
                    if (key(s["first_name"]), key(s["last_name"]), key(s["email"])) == want), None)
        if hit is None:
            out[rid] = (None, None, None, None)
        else:
            admin = int(key(hit["first_name"]) == "admin" and key(hit["last_name"]) == "admin")
            out[rid] = (hit["customer_id"], hit["first_name"], hit["last_name"], admin)
    return out


def last_wins(folder: str, route: str, valid, target_key, value) -> dict:
    """target -> (value, request_id) of the last valid request per target."""
    out = {}
    for rid, _, j in requests(folder, route):
        if j is not None and valid(j):
            for target in target_key(j):
                out[target] = (value(j), rid)
    return out



def stock_flow(folder: str, with_creations: bool = False) -> dict[int, tuple]:
    """Checkouts, production runs and one-line purchases in one request order over shared stock.

    With ``with_creations`` customers from accepted registrations and products
    from accepted additions exist from their request on. request_id -> (status, reason).
    """
    idx = product_index(folder)
    since: dict[str, int] = {}
    new_customers: dict[int, int] = {}
    if with_creations:
        added = add_products(folder)
        for rid, _, j in requests(folder, "/api/admin/products/add"):
            if added[rid][0] == "accepted":
                k = key(j.get("productCode"))
                idx[k] = [{"product_code": text(j.get("productCode")),
                           "stock_quantity": whole(j.get("stockQuantity"))}]
                since[k] = rid
        top = max(s["customer_id"] for s in table(folder, "shopper"))
        accepted = sorted(rid for rid, (status, _, _) in register(folder).items() if status == "accepted")
        new_customers = {top + n + 1: rid for n, rid in enumerate(accepted)}
    pstock = {k: v[0]["stock_quantity"] for k, v in idx.items() if len(v) == 1}
    mats = {m["material_id"]: m["stock_quantity"] for m in table(folder, "raw_material")}
    bom: dict[str, list] = {}
    for b in table(folder, "bill_of_materials"):
        if b["material_id"] in mats:
            bom.setdefault(b["product_code"], []).append((b["material_id"], b["required_quantity"]))
    staff = {e["employee_id"] for e in table(folder, "employee")}
    shoppers = {s["customer_id"] for s in table(folder, "shopper")}
    log = sorted([(rid, route, j) for route in ("/api/orders/checkout-pay", "/api/admin/production/produce",
                                                "/api/admin/purchase")
                  for rid, _, j in requests(folder, route)], key=lambda x: x[0])
    out = {}
    for rid, route, j in log:
        reason = None
        if j is None:
            reason = "bad_json"
        elif route == "/api/orders/checkout-pay":
            cust, country = whole(j.get("customerId")), whole(j.get("countryId"))
            items = j.get("items")
            if not cust or not country or not text(j.get("usedCurrency")) or not text(j.get("paymentMethod")):
                reason = "missing_fields"
            elif not isinstance(items, list) or not items:
                reason = "empty_cart"
            elif cust not in shoppers and not new_customers.get(cust, rid) < rid:
                reason = "unknown_customer"
            else:
                keys = [key(i.get("productCode")) for i in items]
                qs = [whole(i.get("quantity")) for i in items]
                ps = [money(i.get("unitPrice")) for i in items]
                if any(k is None or len(idx.get(k, [])) != 1 or since.get(k, -1) >= rid for k in keys):
                    reason = "unknown_product"
                elif len(set(keys)) < len(keys):
                    reason = "repeated_product"
                elif any(q is None or q <= 0 for q in qs) or any(p is None or p < 0 for p in ps):
                    reason = "bad_item"
                elif any(q > pstock[k] for q, k in zip(qs, keys)):
                    reason = "short_stock"
                elif sum(q * p for q, p in zip(qs, ps)) <= 0:
                    reason = "zero_total"
                else:
                    for q, k in zip(qs, keys):
                        pstock[k] -= q
        elif route == "/api/admin/production/produce":
            code, q = j.get("productCode"), whole(j.get("quantity"))
            matches = idx.get(key(code), [])
            if code is None or q is None or q < 1:
                reason = "bad_quantity"
            elif j.get("employeeId") is not None and whole(j.get("employeeId")) not in staff:
                reason = "unknown_employee"
            elif len(matches) != 1 or since.get(key(code), -1) >= rid:
                reason = "unknown_product"
            else:
                needs = [(m, math.ceil(rq * q)) for m, rq in bom.get(matches[0]["product_code"], [])]
                needs = [(m, n) for m, n in needs if n > 0]
                if any(n > mats[m] for m, n in needs):
                    reason = "short_material"
                else:
                    for m, n in needs:
                        mats[m] -= n
                    pstock[key(code)] += q
        else:
            q, m = whole(j.get("quantity")), whole(j.get("materialId"))
            if whole(j.get("supplierId")) is None or m is None or q is None or q <= 0 \
                    or j.get("expectedDate") is None:
                reason = "missing_fields"
            elif j.get("employeeId") is not None and whole(j.get("employeeId")) not in staff:
                reason = "unknown_employee"
            elif m not in mats:
                reason = "unknown_material"
            else:
                mats[m] += q
        out[rid] = ("accepted" if reason is None else "rejected", reason)
    return out
