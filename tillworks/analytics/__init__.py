"""Sales, customer, product, clickstream and fulfilment reports."""
