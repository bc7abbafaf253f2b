"""DataFrame plans for the warehouse tables: the silver layer, the star schema and additional facts and dimensions."""
