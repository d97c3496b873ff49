"""A synthetic dataset small enough to verify by hand. Invalid records are intentional."""

from __future__ import annotations

from pathlib import Path

PRODUCTS_CSV = """\
product_id,product_name,product_price,supplier_id,supplier_name,store_id,store_name
1,Alpha,10.00$,1,Acme,1,North
2,Beta,20.50$,2,"Bolt, Inc.",1,North
3,Gamma,5.25$,1,Acme Renamed,S-2,South
4,Delta,n/a,3,Acme,2,South
5,Epsilon,1.00$,3,Acme,none,Outlet
1,Alpha Again,99.00$,1,Acme,1,North
"""

CUSTOMERS_CSV = """\
customer_id,customer_name,gender
1,Customer One," Female "
2,Customer Two,Male
3,Customer Three,Female
"""

TRANSACTIONS_CSV = """\
order_id,order_date,product_id,quantity,customer_id
1,1/7/2017 9:05,1,2,1
1,1/7/2017 9:05,2,1,1
2,2/6/2017 10:00,1,1,2
2,2/6/2017 10:00,2,2,2
2,2/6/2017 10:00,3,4,2
3,6/15/2017 12:30,1,20,1
4,12/31/2017 23:59,1,1,2
5,1/2/2018 8:00:45,1,1,1,extra
1,1/7/2017 9:05,1,9,1
6,3/1/2017 10:00,99,1,1
7,3/1/2017 10:00,3,1,77
8,2017-03-01 10:00,1,1,1
9,3/1/2017 10:00,1,x,1
10,3/1/2017 10:00,1
11,3/1/2017 10:00,4,1,1
12,2/30/2017 10:00,5,3,1
"""


def write(data_dir: Path, line_ending: str = "\n") -> dict[str, str]:
    """Write each source CSV to its own subdirectory and return the directory paths by source."""
    csv_by_source = {
        "products": PRODUCTS_CSV,
        "customers": CUSTOMERS_CSV,
        "transactions": TRANSACTIONS_CSV,
    }
    for source, content in csv_by_source.items():
        (data_dir / source).mkdir()
        (data_dir / source / "1.csv").write_text(content, newline=line_ending)
    return {source: str(data_dir / source) for source in csv_by_source}
