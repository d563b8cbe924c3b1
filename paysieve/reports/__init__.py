"""Reports on clean transactions: risk by region, sales and address activity."""
