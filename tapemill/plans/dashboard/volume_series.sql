SELECT event_time, volume FROM tick_data WHERE symbol = 'VELMARA:ZORUSD'
