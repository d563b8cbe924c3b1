SELECT DISTINCT
    refund.sending_address AS seller,
    refund.receiving_address AS buyer,
    refund.amount,
    refund.timestamp AS refund_at,
    sale.timestamp AS sale_at
FROM (FROM clean_feed WHERE transaction_type = 'refund') refund
LEFT JOIN (FROM clean_feed WHERE transaction_type = 'sale') sale
    ON sale.sending_address = refund.receiving_address
    AND sale.receiving_address = refund.sending_address
    AND sale.amount = refund.amount
    AND sale.timestamp BETWEEN refund.timestamp - INTERVAL 24 HOURS AND refund.timestamp
