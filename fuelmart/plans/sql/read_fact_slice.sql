-- One state's regular petrol in the second and third quarters of 2023.
SELECT * FROM staged_prices
WHERE estado = 'SAO PAULO' AND produto = 'GASOLINA COMUM'
    AND data_inicial BETWEEN DATE '2023-04-01' AND DATE '2023-09-30'
