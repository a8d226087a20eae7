SELECT * FROM ${vas_billing_fact}
