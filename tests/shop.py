"""Twelve synthetic payments for five customers, few enough to compute their features by hand."""

from tests.support import at

PAYMENTS = [
    ("tx0001", "cust01", at("2025-10-10 09:00"), 120.5),
    ("tx0002", "cust01", at("2025-10-12 11:30"), 40.0),
    ("tx0003", "cust02", at("2025-10-01 10:00"), 300.0),
    ("tx0004", "cust01", at("2025-09-11 10:00"), 75.0),
    ("tx0005", "cust03", at("2025-09-30 08:00"), 15.0),
    ("tx0006", "cust02", at("2025-10-09 14:00"), 25.0),
    ("tx0007", "cust02", at("2025-10-15 16:00"), 150.0),
    ("tx0008", "cust03", at("2025-10-08 12:00"), 85.0),
    ("tx0009", "cust04", at("2025-10-05 14:30"), 200.0),
    ("tx0010", "cust04", at("2025-10-18 10:15"), 95.0),
    ("tx0011", "cust05", at("2025-10-03 09:45"), 180.0),
    ("tx0012", "cust05", at("2025-10-20 15:20"), 60.0),
]

TODAY = at("2025-10-21")

# Expected mean amount, high-value count and transaction count over the 30 days before TODAY.
VECTORS = [
    ("cust01", 80.25, 1.0, 2.0),
    ("cust02", 475 / 3, 2.0, 3.0),
    ("cust03", 50.0, 0.0, 2.0),
    ("cust04", 147.5, 1.0, 2.0),
    ("cust05", 120.0, 1.0, 2.0),
]
