"""Models trained on historical tickets: SLA breach risk, routing, demand forecasting and theme discovery."""
