-- Most-watched category label per contract.
SELECT Contract, MostWatch FROM ({silver_table})
