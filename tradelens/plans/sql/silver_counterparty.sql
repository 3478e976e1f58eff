SELECT DISTINCT counterparty_id, counterparty_name, broker FROM trading
