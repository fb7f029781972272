"""A plain-Python, one-line-at-a-time model of dump parsing and loading.

It processes each file in line order exactly as the format describes, with no
concern for scale; the Spark jobs must give the same results.
"""

import datetime
import re

REVIEW = re.compile(r"([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\s+(?:cutomer|customer):\s*(\S+)\s+"
                    r"rating:\s*([0-9]+)\s+votes:\s*([0-9]+)\s+helpful:\s*([0-9]+)", re.I)
CUSTOMER = re.compile(r"cu(?:s)?tomer:", re.I)
PREFIXES = [("Id:", "id"), ("ASIN:", "asin"), ("title:", "title"), ("group:", "group"),
            ("salesrank:", "salesrank"), ("similar:", "similar"), ("|", "path")]
INT_MAX, LONG_MAX = 2**31 - 1, 2**63 - 1


def kind_of(line):
    for prefix, kind in PREFIXES:
        if line.startswith(prefix):
            return kind
    return "other"


def value_of(line, label):
    parts = line.split(label)
    return parts[1].strip() if len(parts) > 1 else ""


def strict_int(text, limit):
    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    number = int(text)
    return number if -limit - 1 <= number <= limit else None


def real_date(text):
    y, m, d = (int(x) for x in text.split("-"))
    try:
        return datetime.date(y, m, d) if y >= 1 else None
    except ValueError:
        return None


def parse(lines):
    """lines: iterable of (source_file, line_no, text). Returns records, reviews, rejects."""
    by_file = {}
    for source, number, text in lines:
        by_file.setdefault(source, []).append((number, text))
    records, reviews, rejects = [], [], []
    for source in sorted(by_file):
        current = None
        for number, text in sorted(by_file[source]):
            line = text.strip()
            kind = kind_of(line)
            match = REVIEW.search(line) if kind == "other" else None
            if kind == "id":
                current = {"source_file": source, "id_line_no": number, "end_line_no": number,
                           "lines": [], "product_id": strict_int(value_of(line, "Id:"), LONG_MAX),
                           "id_text": line, "asin": None, "title": None, "product_group": None,
                           "sales_rank": None, "similar_asins": [], "categories": []}
                records.append(current)
                if current["product_id"] is None:
                    rejects.append((source, number, "bad_id", line))
            if current is None:
                if kind in ("asin", "title", "group", "salesrank", "similar", "path") or match:
                    rejects.append((source, number, "orphan_line", line))
                continue
            current["lines"].append(line)
            current["end_line_no"] = number
            if kind == "asin":
                current["asin"] = value_of(line, "ASIN:")
            elif kind == "title":
                current["title"] = value_of(line, "title:")
            elif kind == "group":
                current["product_group"] = value_of(line, "group:")
            elif kind == "salesrank":
                raw = value_of(line, "salesrank:")
                current["sales_rank"] = strict_int(raw, INT_MAX)
                if re.fullmatch(r"[+-]?[0-9]+", raw) and current["sales_rank"] is None:
                    rejects.append((source, number, "int_overflow", line))
            elif kind == "similar":
                current["similar_asins"].extend(line.split()[2:])
            elif kind == "path":
                current["categories"].extend(p.strip() for p in line.split("|") if p.strip())
            elif match:
                date_text, customer, *numbers = match.groups()
                values = [int(n) for n in numbers]
                if any(v > INT_MAX for v in values):
                    rejects.append((source, number, "int_overflow", line))
                elif real_date(date_text) is None:
                    rejects.append((source, number, "bad_date", line))
                else:
                    reviews.append({"source_file": source, "line_no": number, "record": current,
                                    "customer_id": customer, "review_date": real_date(date_text),
                                    "rating": values[0], "votes": values[1], "helpful": values[2],
                                    "line": line})
            elif kind == "other" and CUSTOMER.search(line):
                rejects.append((source, number, "no_match", line))
    return records, reviews, rejects


def accepted(records):
    out = []
    for r in records:
        group_ok = r["product_group"] is None or len(r["product_group"]) <= 50
        if r["product_id"] is not None and r["asin"] and len(r["asin"]) <= 10 and group_ok:
            out.append(dict(r, title=r["title"] or "Sem Nome",
                            product_group=r["product_group"] or "Sem Grupo"))
    return out


def load(lines, existing_products=()):
    """Sequential load into tables holding ``existing_products`` (asin, product_id) pairs."""
    records, reviews, rejects = parse(lines)
    good = accepted(records)
    ids = {pid for _, pid in existing_products}
    asins = {a for a, _ in existing_products}
    stored = []
    for r in good:
        if r["product_id"] in ids or r["asin"] in asins:
            continue
        ids.add(r["product_id"])
        asins.add(r["asin"])
        stored.append(r)
    names = {c for r in good for c in r["categories"]}
    pairs = {(r["asin"], c) for r in good for c in set(r["categories"]) if r["asin"] in asins}
    kept = [v for v in reviews if v["record"]["asin"] in asins and 1 <= v["rating"] <= 5
            and len(v["customer_id"]) <= 70]
    similar = {(r["asin"], s) for r in good for s in r["similar_asins"]
               if r["asin"] in asins and s in asins}
    quarantine = list(rejects)
    for r in records:
        if r["product_id"] is None:
            continue
        if not r["asin"]:
            quarantine.append((r["source_file"], r["id_line_no"], "no_asin", r["id_text"]))
        elif len(r["asin"]) > 10:
            quarantine.append((r["source_file"], r["id_line_no"], "asin_length", r["id_text"]))
        elif r["product_group"] is not None and len(r["product_group"]) > 50:
            quarantine.append((r["source_file"], r["id_line_no"], "group_length", r["id_text"]))
    for r in good:
        if r["categories"] and r["asin"] not in asins:
            quarantine.append((r["source_file"], r["id_line_no"], "pair_unknown_product",
                               r["id_text"]))
    for v in reviews:
        if v["record"]["asin"] not in asins:
            reason = "unknown_product"
        elif not 1 <= v["rating"] <= 5:
            reason = "rating_range"
        elif len(v["customer_id"]) > 70:
            reason = "customer_length"
        else:
            continue
        quarantine.append((v["source_file"], v["line_no"], reason, v["line"]))
    return {"records": records, "reviews": reviews, "rejects": rejects, "accepted": good,
            "product": stored, "category": names, "product_category": pairs,
            "reviewer": {v["customer_id"] for v in kept}, "review": kept,
            "similar_product": similar, "quarantine": quarantine}
