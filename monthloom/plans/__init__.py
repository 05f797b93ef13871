"""Jobs and reports, organised by domain: trips, incidents, population and demand forecasting."""
