"""A small dirty export, written as CSV text, with results worked out by hand.

All names, addresses and amounts are made up for the tests.
"""

CUSTOMERS = """customer_id,first_name,last_name,email,country,registration_date
1," Ada ",Lind," ADA@Example.COM "," sweden ",2024-01-05
2,Bo,Berg,bo@example.com,USA,03/04/2024
3,Cy,Holm,cy@example.com,united kingdom,03-04-2024
4,Di,Ek,,NORWAY,2024/02/29
5,Ed,Ny,ed@example.com,denmark,31.12.2023
6,Flo,Ros,flo@example.com,finland,2024-02-30
2,Bo,Berg,BO@example.com,usa,2024-04-03
,No,Id,none@example.com,sweden,2024-01-01
"""

ORDERS = """order_id,customer_id,order_date,status,total_amount
101,1,2024-01-10T09:30:00," Completed ",40.0
102,1,02-15-2024 12:00:00,SHIPPED,50.0
103,2,20/01/2024 08:15,completed,35.0
104,3,2024/02/01 23:59:59,Cancelled,-5.0
105,4,2024-03-01,pending,21.0
106,99,2024-03-02 10:00:00,completed,10.0
107,,2024-03-03 10:00:00,completed,10.0
108,2,2024-03-04 10:00:00,completed,10.0
101,1,2024-01-10 09:30:00,completed,40.0
,5,2024-03-05 10:00:00,pending,1.0
,6,2024-03-06 10:00:00,pending,2.0
"""

ORDER_ITEMS = """Order_ID," Product_ID ",QUANTITY,Unit_Price
101,10,2,10.0
101,20,1,20.0
102,10,1,10.0
102,10,2,10.0
102,20,1,20.0
103,10,1,10.0
103,20,1,20.0
103,30,1,5.0
104,10,1,10.0
104,40,2,7.5
105,30,3,5.0
105,50,1,3.0
105,,1,3.0
106,10,1,10.0
107,10,1,10.0
108,10,0,10.0
108,20,1,-20.0
108,30,,5.0
"""

PRODUCTS = """Product_ID," Product_Name ",PRICE
10," Mug ",11.0
20,Lamp,22.0
30,Pen,6.0
40,,8.0
50,Freebie,0
"""

FILES = {
    "raw_customers": CUSTOMERS,
    "raw_orders": ORDERS,
    "raw_order_items": ORDER_ITEMS,
    "raw_products": PRODUCTS,
}


def write_golden(folder: str) -> dict[str, str]:
    import os

    paths = {}
    for name, text in FILES.items():
        path = os.path.join(folder, f"{name}.csv")
        with open(path, "w") as f:
            f.write(text)
        paths[name] = path
    return paths
