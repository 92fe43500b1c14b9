SELECT event_time, price FROM tick_data WHERE symbol = 'VELMARA:ZORUSD'
