SELECT seq, symbol, price, event_time, volume FROM tick_data SEMI JOIN subscriptions USING (symbol)
