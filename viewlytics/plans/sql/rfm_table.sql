-- RFM code and segment per contract.
SELECT Contract, RFM, TypeOfCustomers FROM ({rfm_scores})
